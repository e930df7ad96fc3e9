SELECT id, custfname, custlname, custprofession, custage FROM well_formed
