SELECT txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt,
    count(*) FILTER (in_source) AS source_copies,
    count(*) FILTER (NOT in_source) AS target_copies
FROM (SELECT *, true AS in_source FROM txn_history UNION ALL SELECT *, false FROM txn_replica)
GROUP BY ALL
HAVING source_copies <> target_copies
