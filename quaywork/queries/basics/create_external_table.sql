SELECT * FROM waiting_rows
