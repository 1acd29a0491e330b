WITH counts AS (
SELECT 'customer' AS table_name, 'not_null' AS rule, 'CustomerName' AS column_name, CAST(count(*) FILTER (WHERE CustomerName IS NULL) AS BIGINT) AS violations FROM raw_customers
UNION ALL SELECT 'customer', 'not_null', 'Country', CAST(count(*) FILTER (WHERE Country IS NULL) AS BIGINT) FROM raw_customers
UNION ALL SELECT 'customer', 'not_null', 'CustomerID', CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) FROM raw_customers
UNION ALL SELECT 'product', 'not_null', 'ProductID', CAST(count(*) FILTER (WHERE ProductID IS NULL) AS BIGINT) FROM raw_products
UNION ALL SELECT 'product', 'not_null', 'Category', CAST(count(*) FILTER (WHERE Category IS NULL) AS BIGINT) FROM raw_products
UNION ALL SELECT 'product', 'not_null', 'Sub-Category', CAST(count(*) FILTER (WHERE "Sub-Category" IS NULL) AS BIGINT) FROM raw_products
UNION ALL SELECT 'order', 'not_null', 'OrderID', CAST(count(*) FILTER (WHERE OrderID IS NULL) AS BIGINT) FROM raw_orders
UNION ALL SELECT 'order', 'not_null', 'CustomerID', CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) FROM raw_orders
UNION ALL SELECT 'order', 'not_null', 'ProductID', CAST(count(*) FILTER (WHERE ProductID IS NULL) AS BIGINT) FROM raw_orders
)
SELECT table_name, rule, column_name, violations, violations = 0 AS passed FROM counts
