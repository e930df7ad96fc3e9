WITH truth AS (SELECT load_dt, count(*) AS n, sum(finite_amount) AS total FROM loaded GROUP BY load_dt),
replica AS (SELECT load_dt, count(*) AS n FROM txn_replica GROUP BY load_dt),
differences AS (
    (SELECT * FROM txn_history EXCEPT ALL SELECT * FROM txn_replica)
    UNION ALL
    (SELECT * FROM txn_replica EXCEPT ALL SELECT * FROM txn_history)
)
SELECT load_dt,
    CASE WHEN replica.n IS NULL THEN 'copied'
        WHEN truth.n IS NULL THEN 'dropped'
        WHEN load_dt IN (SELECT load_dt FROM differences) THEN 'replaced'
        ELSE 'kept' END AS repair,
    coalesce(replica.n, 0) AS rows_before,
    coalesce(truth.n, 0) AS rows_after,
    total AS amount_after
FROM truth FULL JOIN replica USING (load_dt)
