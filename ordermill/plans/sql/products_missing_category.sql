SELECT * FROM raw_products WHERE Category IS NULL
