SELECT * FROM raw_products
