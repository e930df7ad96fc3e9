SELECT load_dt, count(*) AS row_count, count(*) - count(txnno) AS null_txnno, sum(finite_amount) AS amount_sum
FROM waiting
GROUP BY load_dt
