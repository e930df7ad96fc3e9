SELECT id, custfname, custlname, custage, custprofession FROM well_formed
