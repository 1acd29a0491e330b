SELECT 'customer' AS table_name, 'CustomerID' AS column_name, CAST(length(CustomerID) AS INTEGER) AS key_length, count(*) AS row_count FROM raw_customers GROUP BY 3
UNION ALL SELECT 'product', 'ProductID', CAST(length(ProductID) AS INTEGER), count(*) FROM raw_products GROUP BY 3
UNION ALL SELECT 'order', 'OrderID', CAST(length(OrderID) AS INTEGER), count(*) FROM raw_orders GROUP BY 3
UNION ALL SELECT 'order', 'CustomerID', CAST(length(CustomerID) AS INTEGER), count(*) FROM raw_orders GROUP BY 3
UNION ALL SELECT 'order', 'ProductID', CAST(length(ProductID) AS INTEGER), count(*) FROM raw_orders GROUP BY 3
