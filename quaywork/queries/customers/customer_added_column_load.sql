SELECT drop_date, id, custfname, custlname, custage, custprofession, len(f)::INT AS field_count, f[6] AS extra_field
FROM parsed_lines
WHERE drop_date IS NOT NULL AND len(f) IN (5, 6) AND NOT bad_id AND NOT bad_age
