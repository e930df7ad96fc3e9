WITH contents AS (
    SELECT load_dt, count(*) AS copies,
        dense_rank() OVER (ORDER BY txnno, txndate, custno, amount, category, product, city, state, spendby) AS content_no
    FROM txn_history
    GROUP BY txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt
),
days AS (
    SELECT load_dt, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
        list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS times_loaded,
        count(*) FILTER (first_seen < load_dt) AS seen_before,
        list(content_no ORDER BY content_no) AS content_set
    FROM (SELECT *, min(load_dt) OVER (PARTITION BY content_no) AS first_seen FROM contents)
    GROUP BY load_dt
)
SELECT * EXCLUDE (content_set), nullif(min(load_dt) OVER (PARTITION BY content_set), load_dt) AS same_as FROM days
