SELECT line_id, file_name,
    CASE WHEN len(f) < 5 THEN 'too_few_fields'
        WHEN len(f) > 5 THEN 'too_many_fields'
        WHEN bad_id THEN 'bad_id'
        WHEN bad_age THEN 'bad_age'
        WHEN id IS NULL THEN 'missing_id'
        WHEN custfname IS NULL THEN 'missing_first_name' END AS reason,
    line
FROM parsed_lines
WHERE reason IS NOT NULL
