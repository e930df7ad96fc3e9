WITH days AS (
    SELECT load_dt, count(*) AS row_count, load_dt::DATE - DATE '2000-01-01' AS x, dayofweek(load_dt::DATE) AS weekday
    FROM txn_history GROUP BY load_dt
),
centred AS (
    SELECT *, avg(row_count) OVER (PARTITION BY weekday) AS usual, x - avg(x) OVER (PARTITION BY weekday) AS dx FROM days
)
SELECT load_dt, row_count, expected_rows,
    CASE WHEN row_count > 1.3 * expected_rows THEN 'high'
        WHEN row_count < 0.7 * expected_rows THEN 'low'
        ELSE 'normal' END AS verdict
FROM (
    SELECT *, usual + dx * coalesce(sum(dx * (row_count - usual)) OVER () / nullif(sum(dx * dx) OVER (), 0), 0) AS expected_rows
    FROM centred
)
