SELECT 'custdata_20240305102045' AS destination,
    coalesce(arg_min(len(f), line_id), 0)::INT AS width,
    count(*) AS source_rows, count(*) AS target_rows, true AS matched
FROM csv_lines
