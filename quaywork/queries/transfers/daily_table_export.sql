SELECT 'custs_030524' AS folder, * FROM master_as_csv
