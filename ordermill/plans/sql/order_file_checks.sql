WITH per_record AS (
  SELECT source_file, customer_id, discount, order_date, order_id, price, product_id, profit,
         quantity, row_id, ship_date, ship_mode, count(*) AS n, min(landed_at) AS landed
  FROM order_feed
  GROUP BY source_file, customer_id, discount, order_date, order_id, price, product_id, profit,
           quantity, row_id, ship_date, ship_mode
),
flagged AS (
  SELECT *, (customer_id IS NOT NULL AND discount IS NOT NULL AND order_date IS NOT NULL
             AND order_id IS NOT NULL AND price IS NOT NULL AND product_id IS NOT NULL
             AND profit IS NOT NULL AND quantity IS NOT NULL AND row_id IS NOT NULL
             AND ship_date IS NOT NULL AND ship_mode IS NOT NULL
             AND NOT isnan(discount) AND NOT isnan(price) AND NOT isnan(profit)) AS complete
  FROM per_record
),
per_file AS (
  SELECT source_file, min(landed) AS landed_at, CAST(sum(n) AS BIGINT) AS lines,
         count(*) AS distinct_lines,
         CAST(coalesce(sum(n) FILTER (WHERE complete), 0) AS BIGINT) AS complete_lines,
         CAST(coalesce(sum(n) FILTER (WHERE complete AND length(order_id) <> 14), 0) AS BIGINT) AS bad_order_id
  FROM flagged GROUP BY source_file
)
SELECT *, lines > 0 AND bad_order_id = 0 AS passed FROM per_file
