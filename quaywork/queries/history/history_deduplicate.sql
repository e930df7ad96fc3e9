SELECT *, min(load_dt) OVER (PARTITION BY txnno) AS first_load_dt, count(*) OVER (PARTITION BY txnno) AS copies
FROM txn_history
WHERE txnno IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY txnno ORDER BY load_dt DESC, txndate, custno, amount, category, product, city, state, spendby
) = 1
UNION ALL
SELECT *, load_dt, 1 FROM txn_history WHERE txnno IS NULL
