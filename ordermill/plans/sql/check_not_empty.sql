SELECT 'order' AS table_name, 'not_empty' AS rule, CAST(NULL AS VARCHAR) AS column_name,
       CAST(CASE WHEN (SELECT count(*) FROM order_feed) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       (SELECT count(*) FROM order_feed) > 0 AS passed
UNION ALL
SELECT 'product', 'not_empty', NULL,
       CAST(CASE WHEN (SELECT count(*) FROM product_catalog) = 0 THEN 1 ELSE 0 END AS BIGINT),
       (SELECT count(*) FROM product_catalog) > 0
UNION ALL
SELECT 'customer', 'not_empty', NULL,
       CAST(CASE WHEN (SELECT count(*) FROM customer_roster) = 0 THEN 1 ELSE 0 END AS BIGINT),
       (SELECT count(*) FROM customer_roster) > 0
