SELECT arrived_at::DATE AS arrival_date, hour(arrived_at)::INT AS arrival_hour,
    count(*) AS line_count,
    count(*) FILTER (len(f) <> 9) AS misshapen_lines,
    count(*) - count(txnno) AS null_txnno,
    count(*) FILTER (sale_date < load_dt::DATE) AS late_lines
FROM waiting
GROUP BY ALL
