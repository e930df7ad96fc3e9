SELECT line_id,
    strftime(arrived_at, 'custs_%m%d%y') AS drop_name,
    strftime(arrived_at, '%Y-%m-%d') AS load_date,
    strftime(arrived_at, 'cust_output_json_%Y%m%d%H%M%S') AS snapshot_name
FROM txn_drop_lines
