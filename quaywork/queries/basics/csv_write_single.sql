SELECT * FROM master_as_csv
