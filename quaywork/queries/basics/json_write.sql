SELECT * FROM cust_master
