SELECT load_dt,
    count(DISTINCT date_trunc('hour', arrived_at)) AS files_before,
    ceil(sum(strlen(line) + 1) / (256 * 1024 * 1024))::BIGINT AS files_after,
    count(*) AS row_count,
    count(*) - count(spendby) AS null_spendby,
    count(*) FILTER (spendby = '') AS empty_spendby,
    sum(finite_amount) AS amount_sum
FROM waiting
GROUP BY load_dt
