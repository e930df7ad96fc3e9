SELECT load_dt, txnno, count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows
FROM (SELECT *, true AS in_source FROM txn_history UNION ALL SELECT *, false FROM txn_replica)
GROUP BY load_dt, txnno
HAVING source_rows <> target_rows
