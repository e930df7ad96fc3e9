SELECT txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt, sale_date::VARCHAR AS sale_dt
FROM loaded
UNION ALL
SELECT txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt, sale_date::VARCHAR
FROM waiting
