SELECT load_dt,
    CASE WHEN load_dt::DATE > max(load_dt::DATE) OVER () - 30 THEN 'live' ELSE 'archive' END AS place,
    count(*) AS row_count,
    sum(finite_amount) AS amount_sum
FROM loaded
GROUP BY load_dt
