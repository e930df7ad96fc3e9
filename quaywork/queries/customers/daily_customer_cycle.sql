SELECT run_id,
    CASE WHEN good_rows IS NULL THEN 'absent' WHEN attempt > 1 THEN 'present' ELSE 'copied' END AS copy_status,
    last_value(files.file_name IGNORE NULLS) OVER so_far AS loaded_file,
    coalesce(last_value(good_rows IGNORE NULLS) OVER so_far, (SELECT count(*) FROM cust_master)) AS table_rows,
    runs.file_name AS export_name,
    coalesce(last_value(good_rows IGNORE NULLS) OVER so_far, (SELECT count(*) FROM cust_master)) AS export_rows
FROM scheduled_runs AS runs LEFT JOIN customer_files AS files ON files.file_name = runs.file_name
WINDOW so_far AS (ORDER BY run_no)
