SELECT 'order' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'discount' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(discount)) AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'order_date' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'price' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(price)) AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'profit' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE profit IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(profit)) AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'quantity' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'row_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'ship_date' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'order' AS table_name, 'ship_mode' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE ship_mode IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM order_feed
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM product_catalog
UNION ALL
SELECT 'product' AS table_name, 'category' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM product_catalog
UNION ALL
SELECT 'product' AS table_name, 'sub_category' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE sub_category IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM product_catalog
UNION ALL
SELECT 'product' AS table_name, 'product_name' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM product_catalog
UNION ALL
SELECT 'product' AS table_name, 'state' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM product_catalog
UNION ALL
SELECT 'product' AS table_name, 'price_per_product' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE price_per_product IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(price_per_product)) AS BIGINT) AS nans FROM product_catalog
UNION ALL
SELECT 'customer' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'customer_name' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'email' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'phone' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'address' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'segment' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE segment IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'country' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'city' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'state' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'postal_code' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE postal_code IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
UNION ALL
SELECT 'customer' AS table_name, 'region' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans FROM customer_roster
