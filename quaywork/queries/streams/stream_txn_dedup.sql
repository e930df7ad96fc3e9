SELECT * EXCLUDE (load_dt) FROM waiting_rows WHERE txnno IS NOT NULL
EXCEPT
SELECT * EXCLUDE (load_dt) FROM txn_history
