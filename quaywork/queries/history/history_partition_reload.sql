SELECT * FROM txn_history ANTI JOIN txn_drop_lines USING (load_dt)
UNION ALL
SELECT * FROM waiting_rows
