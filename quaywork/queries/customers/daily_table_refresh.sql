WITH last_loaded AS (
    SELECT file_name FROM scheduled_runs JOIN customer_files USING (file_name) ORDER BY run_no DESC LIMIT 1
)
SELECT id, custfname, custlname, custage, custprofession FROM well_formed JOIN last_loaded USING (file_name)
UNION ALL
SELECT * FROM cust_master WHERE NOT EXISTS (SELECT * FROM last_loaded)
