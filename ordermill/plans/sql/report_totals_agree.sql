WITH cents AS (SELECT CAST(round(Profit * 100) AS BIGINT) AS c, Year, Product_Category, CustomerName FROM master),
by_year AS (SELECT sum(c) AS c FROM cents GROUP BY Year),
by_year_category AS (SELECT sum(c) AS c FROM cents GROUP BY Year, Product_Category),
by_customer AS (SELECT sum(c) AS c FROM cents GROUP BY CustomerName),
by_year_customer AS (SELECT sum(c) AS c FROM cents GROUP BY Year, CustomerName)
SELECT CAST((SELECT sum(c) FROM cents) AS DOUBLE) / 100 AS master_total,
       CAST((SELECT sum(c) FROM by_year) AS DOUBLE) / 100 AS by_year_total,
       CAST((SELECT sum(c) FROM by_year_category) AS DOUBLE) / 100 AS by_year_category_total,
       CAST((SELECT sum(c) FROM by_customer) AS DOUBLE) / 100 AS by_customer_total,
       CAST((SELECT sum(c) FROM by_year_customer) AS DOUBLE) / 100 AS by_year_customer_total
