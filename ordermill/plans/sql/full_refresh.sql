SELECT 'raw.order' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw.product', count(*) FROM raw_products
UNION ALL SELECT 'raw.customer', count(*) FROM raw_customers
UNION ALL SELECT 'customer_en', count(*) FROM customers
UNION ALL SELECT 'product_en', count(*) FROM products
UNION ALL SELECT 'order_en', count(*) FROM enriched
UNION ALL SELECT 'order_master', count(*) FROM master
