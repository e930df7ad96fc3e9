SELECT load_dt, count(*) AS row_count, count(DISTINCT txnno) AS distinct_txnno, sum(finite_amount) AS amount_sum
FROM (SELECT load_dt, txnno, finite_amount FROM loaded UNION ALL SELECT load_dt, txnno, finite_amount FROM waiting)
GROUP BY load_dt
