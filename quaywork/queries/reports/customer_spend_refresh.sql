SELECT custno, count(*) AS row_count, sum(finite_amount) AS amount_sum, max(finite_amount) AS max_amount,
    count(DISTINCT load_dt) AS load_days, max(load_dt) AS last_load_dt
FROM (
    SELECT custno, finite_amount, load_dt FROM loaded ANTI JOIN txn_drop_lines USING (load_dt)
    UNION ALL
    SELECT custno, finite_amount, load_dt FROM waiting
)
GROUP BY custno
