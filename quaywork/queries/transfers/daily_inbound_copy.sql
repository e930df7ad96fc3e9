SELECT file_name, width, kept[1] AS c0, kept[2] AS c1, kept[3] AS c2, kept[4] AS c3, kept[5] AS c4
FROM (SELECT file_name, width, rewritten[1:width] AS kept FROM parsed_lines JOIN customer_files USING (file_name))
WHERE file_name IN (SELECT file_name FROM scheduled_runs)
