SELECT sale_date, outcome, count(*) AS row_count, sum(finite_amount) AS amount_sum
FROM (
    SELECT sale_date, finite_amount,
        CASE WHEN sale_date IS NULL THEN 'undated'
            WHEN sale_date > arrived_at::DATE THEN 'future'
            WHEN sale_date < arrived_at::DATE - 3 THEN 'late'
            WHEN sale_date < max(arrived_at::DATE) OVER () - 3 THEN 'published'
            ELSE 'open' END AS outcome
    FROM waiting
)
GROUP BY sale_date, outcome
