WITH runs AS (SELECT unnest([2, 3]) AS run_no),
history AS (
    SELECT run_no, load_dt, txnno FROM txn_history, runs
    UNION ALL
    SELECT 3, load_dt, txnno FROM waiting
)
SELECT run_no, 'customers' AS table_name, custage::VARCHAR AS partition_value,
    'id,custfname,custlname,custprofession,custage' AS column_names,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM cust_master, runs
GROUP BY run_no, custage
UNION ALL
SELECT run_no, 'history', load_dt,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE txn_history)),
    count(*), count(DISTINCT txnno)
FROM history
GROUP BY run_no, load_dt
