WITH lags AS (SELECT sale_date, (load_dt::DATE - sale_date)::INT AS days FROM loaded)
SELECT sale_date, count(*) AS row_count,
    count(*) FILTER (days < 0) AS early_rows,
    count(*) FILTER (days = 0) AS same_day_rows,
    count(*) FILTER (days > 0) AS late_rows,
    max(days) AS max_lag,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS lag_p95
FROM lags
GROUP BY sale_date
