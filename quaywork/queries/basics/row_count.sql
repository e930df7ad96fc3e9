SELECT 'customers_untyped' AS dataset, count(*) AS row_count FROM csv_lines
UNION ALL SELECT 'customers_typed', count(*) FROM well_formed
UNION ALL SELECT 'transactions_text', count(*) FROM txn_drop_lines
UNION ALL SELECT 'cust_master', count(*) FROM cust_master
UNION ALL SELECT 'txn_history', count(*) FROM txn_history
UNION ALL SELECT 'txn_replica', count(*) FROM txn_replica
