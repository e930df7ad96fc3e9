SELECT txn_history.*, id IS NOT NULL AS known_customer, custfname, custlname, custage, custprofession
FROM txn_history LEFT JOIN master_customers ON custno = id
