WITH layouts AS (
    SELECT 'cust_master' AS table_name,
        unnest(range(1, 6))::INT AS column_no,
        unnest(['id', 'custfname', 'custlname', 'custage', 'custprofession']) AS column_name,
        unnest(['bigint', 'string', 'string', 'smallint', 'string']) AS column_type
    UNION ALL
    SELECT 'txn_history',
        unnest(range(1, 11))::INT,
        unnest(['txnno', 'txndate', 'custno', 'amount', 'category', 'product', 'city', 'state', 'spendby', 'load_dt']),
        unnest(['bigint', 'string', 'bigint', 'double', 'string', 'string', 'string', 'string', 'string', 'string'])
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cust_master) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM txn_history) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_no, column_name, column_type,
    column_name = 'load_dt' AS is_partition,
    count(name) AS row_count,
    count(name) - count(cell) AS null_count,
    CASE WHEN column_type = 'string' THEN coalesce(sum(strlen(cell)), 0)::BIGINT END AS text_bytes
FROM layouts LEFT JOIN cells ON name = column_name
GROUP BY table_name, column_no, column_name, column_type
