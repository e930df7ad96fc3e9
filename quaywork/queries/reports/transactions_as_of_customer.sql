SELECT line_id, txnno, txndate, custno, drop_date, custage, custprofession
FROM waiting LEFT JOIN drop_customers ON id = custno AND drop_date <= sale_date
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY drop_date DESC) = 1
