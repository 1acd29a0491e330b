SELECT *, CASE WHEN CustomerID IS NULL THEN 'missing_id'
               WHEN CustomerName IS NULL THEN 'missing_name'
               ELSE 'missing_country' END AS reason
FROM raw_customers
WHERE CustomerID IS NULL OR CustomerName IS NULL OR Country IS NULL
