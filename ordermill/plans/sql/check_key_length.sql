WITH counts AS (
  SELECT 'customer' AS table_name, 'key_length' AS rule, 'CustomerID' AS column_name,
         CAST(count(*) FILTER (WHERE CustomerID IS NULL OR length(CustomerID) <> 8) AS BIGINT) AS violations
  FROM raw_customers
  UNION ALL
  SELECT 'product', 'key_length', 'ProductID',
         CAST(count(*) FILTER (WHERE ProductID IS NULL OR length(ProductID) <> 15) AS BIGINT)
  FROM raw_products
  UNION ALL
  SELECT 'order', 'key_length', 'OrderID',
         CAST(count(*) FILTER (WHERE OrderID IS NULL OR length(OrderID) <> 14) AS BIGINT)
  FROM raw_orders
)
SELECT table_name, rule, column_name, violations, violations = 0 AS passed FROM counts
