WITH repaired AS (SELECT * FROM transaction_readings WHERE reading = 'csv' AND len(f) = 9)
SELECT line_id, load_dt, 'repaired' AS outcome, txnno, txndate, custno, amount, category, product, city, state, spendby
FROM repaired
UNION ALL
SELECT line_id, load_dt, CASE WHEN len(f) = 9 THEN 'plain' ELSE 'suspect' END,
    txnno, txndate, custno, amount, category, product, city, state, spendby
FROM waiting ANTI JOIN repaired USING (line_id)
