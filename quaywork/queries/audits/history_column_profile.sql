WITH cells AS (
    SELECT load_dt,
        unnest(['txnno', 'custno', 'amount', 'txndate', 'category', 'product', 'city', 'state', 'spendby']) AS column_name,
        unnest([txnno::VARCHAR, custno::VARCHAR, CASE WHEN amount = 0 THEN '0' ELSE amount::VARCHAR END,
            txndate, category, product, city, state, spendby]) AS cell,
        unnest([txnno::DOUBLE, custno::DOUBLE, finite_amount]) AS number
    FROM loaded
)
SELECT load_dt, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN column_name NOT IN ('txnno', 'custno', 'amount')
        THEN count(*) FILTER (regexp_full_match(cell, '[\x00-\x20]*')) END AS blank_count,
    CASE WHEN column_name NOT IN ('txnno', 'custno', 'amount') THEN max(length(cell))::INT END AS max_length,
    min(number) AS min_number, max(number) AS max_number
FROM cells
GROUP BY GROUPING SETS ((load_dt, column_name), (column_name))
