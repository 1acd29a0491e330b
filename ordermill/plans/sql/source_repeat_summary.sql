WITH o AS (
  SELECT customer_id, discount, order_date, order_id, price, product_id, profit, quantity,
         row_id, ship_date, ship_mode, count(*) AS n
  FROM order_feed
  GROUP BY customer_id, discount, order_date, order_id, price, product_id, profit, quantity,
           row_id, ship_date, ship_mode
),
p AS (SELECT *, count(*) AS n FROM product_catalog GROUP BY ALL),
c AS (SELECT *, count(*) AS n FROM customer_roster GROUP BY ALL),
ok AS (SELECT row_id AS k, sum(n) AS r, count(*) AS d FROM o GROUP BY row_id),
pk AS (SELECT product_id AS k, sum(n) AS r, count(*) AS d FROM p GROUP BY product_id),
ck AS (SELECT customer_id AS k, sum(n) AS r, count(*) AS d FROM c GROUP BY customer_id),
s AS (
  SELECT 'order' AS table_name, sum(r) AS row_count, sum(d) AS distinct_rows, 'row_id' AS key_column,
         count(*) FILTER (WHERE k IS NOT NULL AND d >= 2) AS repeated_keys FROM ok
  UNION ALL SELECT 'product', sum(r), sum(d), 'product_id', count(*) FILTER (WHERE k IS NOT NULL AND d >= 2) FROM pk
  UNION ALL SELECT 'customer', sum(r), sum(d), 'customer_id', count(*) FILTER (WHERE k IS NOT NULL AND d >= 2) FROM ck
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(row_count - distinct_rows AS BIGINT) AS repeated_rows, key_column,
       CAST(repeated_keys AS BIGINT) AS repeated_keys
FROM s
