SELECT run_id, file_name,
    CASE WHEN files.width IS NULL THEN 'failed_missing' WHEN attempt > 1 THEN 'failed_exists' ELSE 'copied' END AS status,
    CASE WHEN attempt = 1 THEN files.width END AS width,
    CASE WHEN attempt = 1 THEN filled_lines END AS rows_copied
FROM scheduled_runs LEFT JOIN customer_files AS files USING (file_name)
