WITH views(table_name, view_name) AS (
  VALUES ('order', 'order_feed'), ('product', 'product_catalog'), ('customer', 'customer_roster')
)
SELECT v.table_name, 'no_spaces' AS rule, CAST(NULL AS VARCHAR) AS column_name,
       CAST(count(*) FILTER (WHERE replace(c.column_name, ' ', '') LIKE '% %') AS BIGINT) AS violations,
       count(*) FILTER (WHERE replace(c.column_name, ' ', '') LIKE '% %') = 0 AS passed
FROM views v JOIN information_schema.columns c ON c.table_name = v.view_name
GROUP BY v.table_name
