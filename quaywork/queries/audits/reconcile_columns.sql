WITH cells AS (
    SELECT in_source, load_dt, txnno,
        unnest(['txndate', 'custno', 'amount', 'category', 'product', 'city', 'state', 'spendby']) AS column_name,
        unnest([txndate, custno::VARCHAR, CASE WHEN amount = 0 THEN '0' ELSE amount::VARCHAR END,
            category, product, city, state, spendby]) AS cell
    FROM (
        SELECT * FROM (SELECT *, true AS in_source FROM txn_history UNION ALL SELECT *, false FROM txn_replica)
        QUALIFY count(*) OVER (PARTITION BY in_source, load_dt, txnno) = 1
    )
)
SELECT load_dt, column_name, count(*) AS pairs,
    count(*) FILTER (s.cell IS NOT NULL AND t.cell IS NULL) AS lost,
    count(*) FILTER (s.cell IS NULL AND t.cell IS NOT NULL) AS gained,
    count(*) FILTER (s.cell <> t.cell) AS changed
FROM cells AS s JOIN cells AS t USING (load_dt, txnno, column_name)
WHERE s.in_source AND NOT t.in_source
GROUP BY load_dt, column_name
