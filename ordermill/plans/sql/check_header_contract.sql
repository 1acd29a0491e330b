WITH expected(table_name, view_name, position, name) AS (
  VALUES ('order', 'order_feed', 1, 'customer_id'), ('order', 'order_feed', 2, 'discount'),
         ('order', 'order_feed', 3, 'order_date'), ('order', 'order_feed', 4, 'order_id'),
         ('order', 'order_feed', 5, 'price'), ('order', 'order_feed', 6, 'product_id'),
         ('order', 'order_feed', 7, 'profit'), ('order', 'order_feed', 8, 'quantity'),
         ('order', 'order_feed', 9, 'row_id'), ('order', 'order_feed', 10, 'ship_date'),
         ('order', 'order_feed', 11, 'ship_mode'),
         ('product', 'product_catalog', 1, 'product_id'), ('product', 'product_catalog', 2, 'category'),
         ('product', 'product_catalog', 3, 'sub_category'), ('product', 'product_catalog', 4, 'product_name'),
         ('product', 'product_catalog', 5, 'state'), ('product', 'product_catalog', 6, 'price_per_product'),
         ('customer', 'customer_roster', 1, 'customer_id'), ('customer', 'customer_roster', 2, 'customer_name'),
         ('customer', 'customer_roster', 3, 'email'), ('customer', 'customer_roster', 4, 'phone'),
         ('customer', 'customer_roster', 5, 'address'), ('customer', 'customer_roster', 6, 'segment'),
         ('customer', 'customer_roster', 7, 'country'), ('customer', 'customer_roster', 8, 'city'),
         ('customer', 'customer_roster', 9, 'state'), ('customer', 'customer_roster', 10, 'postal_code'),
         ('customer', 'customer_roster', 11, 'region')
),
views(table_name, view_name) AS (
  VALUES ('order', 'order_feed'), ('product', 'product_catalog'), ('customer', 'customer_roster')
),
actual AS (
  SELECT v.table_name, row_number() OVER (PARTITION BY v.table_name ORDER BY c.ordinal_position) AS position,
         c.column_name AS name
  FROM information_schema.columns c JOIN views v ON c.table_name = v.view_name
  WHERE c.column_name NOT IN ('source_file', 'landed_at') OR v.table_name <> 'order'
)
SELECT table_name, 'header_contract' AS rule, CAST(NULL AS VARCHAR) AS column_name,
       CAST(count(*) FILTER (WHERE a.name IS DISTINCT FROM e.name) AS BIGINT) AS violations,
       count(*) FILTER (WHERE a.name IS DISTINCT FROM e.name) = 0 AS passed
FROM actual a FULL JOIN expected e USING (table_name, position)
GROUP BY table_name
