SELECT unnest(['table', 'json']) AS sink, id, custfname, custlname, custage, custprofession FROM well_formed
UNION ALL
SELECT 'csv', id, rewritten[2], rewritten[3], custage, rewritten[5] FROM well_formed
