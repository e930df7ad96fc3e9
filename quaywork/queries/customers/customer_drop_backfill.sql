SELECT drop_date, id, custfname, custlname, custage, custprofession FROM well_formed WHERE drop_date IS NOT NULL
