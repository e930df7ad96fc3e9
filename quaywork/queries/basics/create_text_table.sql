SELECT * EXCLUDE (load_dt) FROM waiting_rows
