SELECT txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt
FROM waiting ANTI JOIN txn_history USING (txnno)
WHERE txnno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txnno ORDER BY load_dt, line_id) = 1
