SELECT file_name, id, count(*) AS row_count,
    count(DISTINCT (custfname, custlname, custage, custprofession)) AS variants,
    nullif(concat_ws(',',
        CASE WHEN count(DISTINCT [custfname]) > 1 THEN 'custfname' END,
        CASE WHEN count(DISTINCT [custlname]) > 1 THEN 'custlname' END,
        CASE WHEN count(DISTINCT [custage]) > 1 THEN 'custage' END,
        CASE WHEN count(DISTINCT [custprofession]) > 1 THEN 'custprofession' END), '') AS differing_columns
FROM well_formed
WHERE id IS NOT NULL
GROUP BY file_name, id
HAVING count(*) > 1
