WITH days AS (
    SELECT load_dt, count(*) AS lines, sum(finite_amount) AS amount FROM waiting GROUP BY load_dt
),
so_far AS (
    SELECT run.load_dt, run.lines AS own_lines, earlier.lines, earlier.amount,
        run.load_dt::DATE - earlier.load_dt::DATE < 30 AS is_live
    FROM days AS run
    JOIN days AS earlier ON earlier.load_dt <= run.load_dt
)
SELECT load_dt,
    (SELECT count(*) FROM days) - count(*) AS waiting_files,
    own_lines AS staged_rows,
    own_lines AS exported_rows,
    count(*) FILTER (is_live) AS partition_count,
    (sum(lines) FILTER (is_live))::BIGINT AS live_rows,
    sum(amount) FILTER (is_live) AS live_amount,
    coalesce(sum(lines) FILTER (NOT is_live), 0)::BIGINT AS archived_rows
FROM so_far
GROUP BY load_dt, own_lines
