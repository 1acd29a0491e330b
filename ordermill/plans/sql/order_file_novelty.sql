WITH file_time AS (
  SELECT source_file, min(landed_at) AS landed_at FROM order_feed GROUP BY source_file
),
per_file_record AS (
  SELECT source_file, customer_id, discount, order_date, order_id, price, product_id, profit,
         quantity, row_id, ship_date, ship_mode, count(*) AS n
  FROM order_feed
  GROUP BY source_file, customer_id, discount, order_date, order_id, price, product_id, profit,
           quantity, row_id, ship_date, ship_mode
),
first_file AS (
  SELECT arg_min(p.source_file, (t.landed_at, p.source_file)) AS source_file
  FROM per_file_record p JOIN file_time t USING (source_file)
  GROUP BY customer_id, discount, order_date, order_id, price, product_id, profit,
           quantity, row_id, ship_date, ship_mode
),
new_per_file AS (SELECT source_file, count(*) AS new_records FROM first_file GROUP BY source_file),
per_file AS (
  SELECT source_file, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_records
  FROM per_file_record GROUP BY source_file
)
SELECT f.source_file, t.landed_at, f.lines, f.distinct_records,
       CAST(coalesce(n.new_records, 0) AS BIGINT) AS new_records,
       CAST(f.distinct_records - coalesce(n.new_records, 0) AS BIGINT) AS repeated_records
FROM per_file f JOIN file_time t USING (source_file) LEFT JOIN new_per_file n USING (source_file)
