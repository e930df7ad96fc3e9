WITH files AS (SELECT file_name, count(*) AS n, max(arrived_at) AS complete_at FROM cust_drop_lines GROUP BY file_name)
SELECT run_id, file_name,
    CASE WHEN run_id IS NULL THEN 'unexpected'
        WHEN n IS NULL THEN 'missing'
        WHEN complete_at <= run_ts THEN 'on_time'
        ELSE 'late' END AS status,
    coalesce(n, 0) AS line_count,
    CASE WHEN complete_at > run_ts THEN (epoch_us(complete_at) - epoch_us(run_ts)) // 1000000 END AS seconds_late
FROM scheduled_runs FULL JOIN files USING (file_name)
