SELECT * REPLACE ('2024-03-05' AS load_dt) FROM txn_history
