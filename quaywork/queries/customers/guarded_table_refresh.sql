WITH RECURSIVE drops AS (
    SELECT row_number() OVER (ORDER BY drop_date) AS drop_no, drop_date, good_rows,
        filled_lines - good_rows AS bad_rows
    FROM customer_files WHERE drop_date IS NOT NULL
),
decisions AS (
    SELECT 0::BIGINT AS drop_no, NULL::VARCHAR AS decision, count(*) AS table_rows FROM cust_master
    UNION ALL
    SELECT drop_no, verdict, CASE WHEN verdict = 'loaded' THEN good_rows ELSE table_rows END
    FROM (
        SELECT drops.drop_no, good_rows, table_rows,
            CASE WHEN bad_rows * 20 > good_rows + bad_rows THEN 'rejected_malformed'
                WHEN good_rows * 5 < table_rows * 4 THEN 'rejected_shrunk'
                ELSE 'loaded' END AS verdict
        FROM decisions JOIN drops ON drops.drop_no = decisions.drop_no + 1
    )
)
SELECT drop_date, good_rows, bad_rows, decision, table_rows FROM drops JOIN decisions USING (drop_no)
