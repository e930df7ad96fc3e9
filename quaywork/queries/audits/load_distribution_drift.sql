WITH counts AS (
    SELECT load_dt, column_name, cell, count(*) AS n
    FROM txn_history UNPIVOT INCLUDE NULLS (cell FOR column_name IN (category, state, spendby))
    GROUP BY ALL
),
compared AS (
    SELECT days.load_dt, column_name, cell,
        coalesce(sum(n) FILTER (counts.load_dt = days.load_dt), 0) AS own,
        coalesce(sum(n) FILTER (counts.load_dt < days.load_dt), 0) AS earlier
    FROM (SELECT DISTINCT load_dt FROM txn_history) AS days
    JOIN counts ON counts.load_dt::DATE BETWEEN days.load_dt::DATE - 7 AND days.load_dt::DATE
    GROUP BY ALL
)
SELECT load_dt, column_name, row_count, baseline_rows,
    CASE WHEN baseline_rows > 0 THEN count(*) FILTER (earlier = 0) END AS new_values,
    sum(abs(own / row_count - earlier / nullif(baseline_rows, 0))) / 2 AS distance
FROM (
    SELECT *, sum(own) OVER same_day::BIGINT AS row_count, sum(earlier) OVER same_day::BIGINT AS baseline_rows
    FROM compared WINDOW same_day AS (PARTITION BY load_dt, column_name)
)
GROUP BY load_dt, column_name, row_count, baseline_rows
