SELECT id, rewritten[2] AS custfname, rewritten[3] AS custlname, custage, rewritten[5] AS custprofession
FROM well_formed
