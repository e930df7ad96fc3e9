SELECT (3 - bit_count(grouping(sale_month, state, category)))::INT AS depth, sale_month, state, category,
    count(*) AS row_count, count(DISTINCT custno) AS customers, sum(finite_amount) AS amount_sum
FROM (SELECT *, left(sale_date::VARCHAR, 7) AS sale_month FROM loaded)
GROUP BY ROLLUP (sale_month, state, category)
HAVING count(*) > 0
