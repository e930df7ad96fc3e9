WITH cells AS (
    SELECT *, regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare
    FROM cust_master UNPIVOT (cell FOR column_name IN (custfname, custlname, custprofession))
)
SELECT export_format, column_name, effect, count(*) AS value_count, min(id) AS least_id
FROM (
    SELECT id, column_name, 'csv' AS export_format,
        CASE WHEN bare = '' THEN 'nulled' WHEN regexp_matches(bare, '[\r\n]') THEN 'split'
            WHEN bare <> cell THEN 'trimmed' ELSE 'intact' END AS effect
    FROM cells
    UNION ALL
    SELECT id, column_name, 'text',
        CASE WHEN regexp_matches(cell, '[\r\n]') THEN 'split' WHEN contains(cell, ',') THEN 'shifted'
            WHEN cell = '\N' THEN 'nulled' ELSE 'intact' END
    FROM cells
)
GROUP BY ALL
