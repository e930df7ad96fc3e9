SELECT target, custage, count(*) AS row_count
FROM (
    SELECT strftime(drop_date, 'cust_output_json_%Y%m%d102045') AS target, custage
    FROM well_formed WHERE drop_date IS NOT NULL
    UNION ALL
    SELECT unnest(['table', 'cust_csv']), custage
    FROM well_formed WHERE drop_date = (SELECT max(drop_date) FROM customer_files)
)
GROUP BY target, custage
