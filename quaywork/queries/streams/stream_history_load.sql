SELECT line_id, txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt
FROM waiting
