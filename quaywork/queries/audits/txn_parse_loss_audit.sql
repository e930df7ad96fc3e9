WITH filled AS (SELECT * FROM waiting WHERE regexp_matches(line, '[^\x00-\x20]')),
numbers AS (
    SELECT line_id, load_dt,
        unnest(['txnno', 'custno', 'amount']) AS name,
        unnest([f[1], f[3], f[4]]) AS raw,
        unnest([txnno IS NULL, custno IS NULL, amount IS NULL]) AS is_null
    FROM filled
)
SELECT line_id, load_dt, 'blank' AS issue, NULL::VARCHAR AS raw_value FROM waiting ANTI JOIN filled USING (line_id)
UNION ALL SELECT line_id, load_dt, 'too_few_fields', NULL FROM filled WHERE len(f) < 9
UNION ALL SELECT line_id, load_dt, 'too_many_fields', NULL FROM filled WHERE len(f) > 9
UNION ALL SELECT line_id, load_dt, 'lost_' || name, raw FROM numbers WHERE is_null AND raw NOT IN ('', '\N')
UNION ALL SELECT line_id, load_dt, 'cut_' || name, raw FROM numbers WHERE NOT is_null AND name <> 'amount' AND contains(raw, '.')
