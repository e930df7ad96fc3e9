WITH s AS (SELECT load_dt, count(*) AS n, sum(amount) FILTER (isfinite(amount)) AS total FROM txn_history GROUP BY load_dt),
t AS (SELECT load_dt, count(*) AS n, sum(amount) FILTER (isfinite(amount)) AS total FROM txn_replica GROUP BY load_dt),
lacking AS (SELECT * FROM txn_history EXCEPT ALL SELECT * FROM txn_replica)
SELECT load_dt,
    coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
    s.total AS source_amount, t.total AS target_amount,
    CASE WHEN t.n IS NULL THEN 'missing_in_target'
        WHEN s.n IS NULL THEN 'missing_in_source'
        WHEN s.n <> t.n THEN 'count_differs'
        WHEN load_dt IN (SELECT load_dt FROM lacking) THEN 'content_differs'
        ELSE 'equal' END AS verdict
FROM s FULL JOIN t USING (load_dt)
