SELECT run_no, load_dt, strftime(load_dt::DATE, 'txns_%m%d%y') AS folder, count(*) AS row_count
FROM (
    SELECT 1 AS run_no, load_dt FROM txn_history
    UNION ALL SELECT 2, load_dt FROM txn_history WHERE load_dt IN (SELECT load_dt FROM txn_drop_lines)
    UNION ALL SELECT 2, load_dt FROM txn_drop_lines
)
GROUP BY run_no, load_dt
