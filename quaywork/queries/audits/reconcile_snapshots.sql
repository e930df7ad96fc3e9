WITH folders AS (SELECT folder, bool_and(finished) AS finished FROM cust_snapshot_lines GROUP BY folder),
held AS (SELECT (id, custfname, custlname, custage, custprofession) AS customer, count(*) AS n FROM cust_master GROUP BY ALL),
seen AS (
    SELECT folder, sound, (id, custfname, custlname, custage, custprofession) AS customer, count(*) AS n
    FROM snapshot_lines GROUP BY ALL
),
totals AS (
    SELECT folder, finished,
        coalesce(sum(seen.n) FILTER (NOT sound), 0)::BIGINT AS malformed_lines,
        coalesce(sum(seen.n) FILTER (sound), 0)::BIGINT AS snapshot_rows,
        coalesce(sum(least(seen.n, coalesce(held.n, 0))) FILTER (sound), 0)::BIGINT AS matching_rows
    FROM folders LEFT JOIN seen USING (folder) LEFT JOIN held ON held.customer IS NOT DISTINCT FROM seen.customer
    GROUP BY folder, finished
)
SELECT *, snapshot_rows - matching_rows AS only_in_snapshot,
    (SELECT count(*) FROM cust_master) - matching_rows AS only_in_table
FROM totals
