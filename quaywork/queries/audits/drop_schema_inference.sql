WITH fields AS (SELECT file_name, generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS field FROM csv_lines)
SELECT file_name, field_no, count(*) AS present, count(field) AS filled, count(n) AS integers,
    max(length(field))::INT AS max_length,
    CASE WHEN count(field) = 0 THEN 'string'
        WHEN count(try_cast(n AS SMALLINT)) * 20 >= count(field) * 19 THEN 'smallint'
        WHEN count(try_cast(n AS INT)) * 20 >= count(field) * 19 THEN 'int'
        WHEN count(n) * 20 >= count(field) * 19 THEN 'bigint'
        ELSE 'string' END AS suggested_type
FROM (SELECT *, CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END AS n FROM fields)
GROUP BY file_name, field_no
