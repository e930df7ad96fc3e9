SELECT run_id, id, custfname, custlname, custage, custprofession
FROM scheduled_runs JOIN well_formed USING (file_name)
