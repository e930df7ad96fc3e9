SELECT custno, count(*) AS row_count, sum(finite_amount) AS amount_sum,
    min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt,
    (SELECT min(drop_date) FROM well_formed WHERE id = custno) AS first_drop_date
FROM loaded ANTI JOIN cust_master ON custno = id
GROUP BY custno
