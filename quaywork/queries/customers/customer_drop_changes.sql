WITH drops AS (
    SELECT drop_date, lead(drop_date) OVER (ORDER BY drop_date) AS next_drop
    FROM customer_files WHERE drop_date IS NOT NULL
),
previous AS (
    SELECT drop_customers.* REPLACE (next_drop AS drop_date)
    FROM drop_customers JOIN drops ON drops.drop_date = drop_customers.drop_date
    WHERE next_drop IS NOT NULL
)
SELECT drop_date, 'insert' AS change_kind, id, custfname, custlname, custage, custprofession, NULL AS changed_columns
FROM drop_customers ANTI JOIN previous USING (drop_date, id)
UNION ALL
SELECT drop_date, 'delete', id, custfname, custlname, custage, custprofession, NULL
FROM previous ANTI JOIN drop_customers USING (drop_date, id)
UNION ALL
SELECT drop_date, 'update', id, n.custfname, n.custlname, n.custage, n.custprofession,
    concat_ws(',',
        CASE WHEN n.custfname IS DISTINCT FROM o.custfname THEN 'custfname' END,
        CASE WHEN n.custlname IS DISTINCT FROM o.custlname THEN 'custlname' END,
        CASE WHEN n.custage IS DISTINCT FROM o.custage THEN 'custage' END,
        CASE WHEN n.custprofession IS DISTINCT FROM o.custprofession THEN 'custprofession' END) AS changed
FROM drop_customers AS n JOIN previous AS o USING (drop_date, id)
WHERE changed <> ''
