SELECT sale_date, custprofession, count(*) AS row_count, sum(finite_amount) AS amount_sum
FROM waiting
LEFT JOIN (SELECT id, min(custprofession) AS custprofession FROM cust_master GROUP BY id) ON id = custno
GROUP BY sale_date, custprofession
