SELECT *, source_rows = target_rows AS matched
FROM (SELECT (SELECT count(*) FROM txn_history) AS source_rows, (SELECT count(*) FROM txn_replica) AS target_rows)
