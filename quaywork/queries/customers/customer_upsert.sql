WITH winners AS (
    SELECT * FROM drop_customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_date DESC) = 1
)
SELECT w.id, w.custfname, w.custlname, w.custage, w.custprofession, drop_date,
    CASE WHEN m.id IS NULL THEN 'inserted'
        WHEN (w.custfname, w.custlname, w.custage, w.custprofession)
            IS NOT DISTINCT FROM (m.custfname, m.custlname, m.custage, m.custprofession) THEN 'unchanged'
        ELSE 'updated' END AS change_kind
FROM winners AS w LEFT JOIN master_customers AS m ON m.id = w.id
UNION ALL
SELECT *, NULL, 'not_delivered' FROM master_customers ANTI JOIN winners USING (id)
