SELECT drop_date,
    CASE WHEN good_rows > 0 THEN 'loaded' ELSE 'rejected_empty' END AS status,
    rows_before AS rows_during,
    rows_before AS rows_across,
    coalesce(nullif(good_rows, 0), rows_before) AS rows_after
FROM (
    SELECT *, coalesce(
        lag(nullif(good_rows, 0) IGNORE NULLS) OVER (ORDER BY drop_date),
        (SELECT count(*) FROM cust_master)
    ) AS rows_before
    FROM customer_files WHERE drop_date IS NOT NULL
)
