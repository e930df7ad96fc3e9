WITH
-- Non-blank customer lines with their CSV fields f, and the drop date that their file name gives.
csv_lines AS (
    SELECT line_id, file_name, line,
        CASE WHEN regexp_full_match(file_name, 'custs_[0-9]{6}')
            THEN try_cast('20' || file_name[11:12] || '-' || file_name[7:8] || '-' || file_name[9:10] AS DATE)
        END AS drop_date,
        [
            nullif(CASE WHEN starts_with(token, '"')
                THEN regexp_replace(regexp_extract(token, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
                ELSE token END, '')
            FOR token IN regexp_extract_all(',' || line, ',((?:"(?:[^"\\]|\\.?)*)?[^,]*)', 1)
        ] AS f
    FROM cust_drop_lines
    WHERE regexp_matches(line, '[^\x00-\x20]')
),
-- The same lines with the customer columns, and their fields as a CSV rewrite leaves them.
parsed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
        f[2] AS custfname,
        f[3] AS custlname,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS SMALLINT) END AS custage,
        f[5] AS custprofession,
        f[1] IS NOT NULL AND id IS NULL AS bad_id,
        f[4] IS NOT NULL AND custage IS NULL AS bad_age,
        [nullif(regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') FOR v IN f] AS rewritten
    FROM csv_lines
),
well_formed AS (
    SELECT * FROM parsed_lines WHERE len(f) = 5 AND NOT bad_id AND NOT bad_age
),
-- One customer per drop and id: the last line.
drop_customers AS (
    SELECT drop_date, id, custfname, custlname, custage, custprofession
    FROM well_formed
    WHERE drop_date IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY drop_date, id ORDER BY line_id DESC) = 1
),
-- Every customer file, even one of blank lines only.
customer_files AS (
    SELECT file_name,
        CASE WHEN regexp_full_match(file_name, 'custs_[0-9]{6}')
            THEN try_cast('20' || file_name[11:12] || '-' || file_name[7:8] || '-' || file_name[9:10] AS DATE)
        END AS drop_date,
        count(csv_lines.line_id) AS filled_lines,
        count(well_formed.line_id) AS good_rows,
        coalesce(arg_min(len(csv_lines.f), line_id), 0)::INT AS width
    FROM cust_drop_lines
    LEFT JOIN csv_lines USING (line_id, file_name)
    LEFT JOIN well_formed USING (line_id, file_name)
    GROUP BY file_name
),
scheduled_runs AS (
    SELECT run_id, run_ts, 'custs_' || strftime(run_ts, '%m%d%y') AS file_name,
        row_number() OVER (ORDER BY run_ts, run_id) AS run_no,
        row_number() OVER (PARTITION BY strftime(run_ts, '%m%d%y') ORDER BY run_ts, run_id) AS attempt
    FROM run_calendar
),
-- One row per id of the customer master.
master_customers AS (
    SELECT * FROM cust_master
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY custfname NULLS LAST, custlname NULLS LAST, custage NULLS LAST, custprofession NULLS LAST
    ) = 1
),
-- The customer master as it reads back from CSV.
master_as_csv AS (
    SELECT id,
        nullif(regexp_replace(custfname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS custfname,
        nullif(regexp_replace(custlname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS custlname,
        custage,
        nullif(regexp_replace(custprofession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS custprofession
    FROM cust_master
),
-- Transaction lines split both ways: at every comma, and as CSV.
transaction_fields AS (
    SELECT *, 'plain' AS reading, string_split(line, ',') AS f FROM txn_drop_lines
    UNION ALL
    SELECT *, 'csv', [
        nullif(CASE WHEN starts_with(token, '"')
            THEN regexp_replace(regexp_extract(token, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
            ELSE token END, '')
        FOR token IN regexp_extract_all(',' || line, ',((?:"(?:[^"\\]|\\.?)*)?[^,]*)', 1)
    ]
    FROM txn_drop_lines
    WHERE len(string_split(line, ',')) > 9
),
transaction_readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]*)?')
            THEN try_cast(split_part(f[1], '.', 1) AS BIGINT) END AS txnno,
        nullif(f[2], '\N') AS txndate,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]*)?')
            THEN try_cast(split_part(f[3], '.', 1) AS BIGINT) END AS custno,
        CASE WHEN regexp_full_match(f[4], ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *')
            THEN try_cast(trim(f[4]) AS DOUBLE) END AS amount,
        nullif(f[5], '\N') AS category,
        nullif(f[6], '\N') AS product,
        nullif(f[7], '\N') AS city,
        nullif(f[8], '\N') AS state,
        nullif(f[9], '\N') AS spendby
    FROM transaction_fields
),
-- Transaction lines read as plain text, with their valid day of sale and finite amount.
waiting AS (
    SELECT *,
        CASE WHEN regexp_full_match(txndate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND txndate >= '0001'
            THEN try_cast(txndate AS DATE) END AS sale_date,
        CASE WHEN isfinite(amount) THEN amount END AS finite_amount
    FROM transaction_readings
    WHERE reading = 'plain'
),
waiting_rows AS (
    SELECT txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt FROM waiting
),
-- The history with its valid days of sale and finite amounts.
loaded AS (
    SELECT *,
        CASE WHEN regexp_full_match(txndate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND txndate >= '0001'
            THEN try_cast(txndate AS DATE) END AS sale_date,
        CASE WHEN isfinite(amount) THEN amount END AS finite_amount
    FROM txn_history
),
-- Non-blank snapshot lines with their customer, and whether they are well-formed.
snapshot_lines AS (
    SELECT folder,
        try_cast(doc ->> 'id' AS BIGINT) AS id,
        doc ->> 'custfname' AS custfname,
        doc ->> 'custlname' AS custlname,
        try_cast(doc ->> 'custage' AS SMALLINT) AS custage,
        doc ->> 'custprofession' AS custprofession,
        coalesce(json_type(doc) = 'OBJECT'
            AND (coalesce(json_type(doc, 'id'), 'NULL') = 'NULL'
                OR json_type(doc, 'id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL)
            AND (coalesce(json_type(doc, 'custage'), 'NULL') = 'NULL'
                OR json_type(doc, 'custage') IN ('BIGINT', 'UBIGINT') AND custage IS NOT NULL),
            false) AS sound
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM cust_snapshot_lines)
    WHERE regexp_matches(line, '[^\x00-\x20]')
)
