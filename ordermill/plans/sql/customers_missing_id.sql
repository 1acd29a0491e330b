SELECT * FROM raw_customers WHERE CustomerID IS NULL
