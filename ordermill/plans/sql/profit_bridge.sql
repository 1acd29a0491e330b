WITH flagged AS (
  SELECT o.*,
         CASE
           WHEN o.CustomerID IS NULL OR o.Discount IS NULL OR o.OrderDate IS NULL OR o.OrderID IS NULL
             OR o.Price IS NULL OR o.ProductID IS NULL OR o.Profit IS NULL OR o.Quantity IS NULL
             OR o.RowID IS NULL OR o.ShipDate IS NULL OR o.ShipMode IS NULL THEN 'null_field'
           WHEN isnan(o.Discount) OR isnan(o.Price) OR isnan(o.Profit) THEN 'nan_value'
           WHEN NOT regexp_full_match(o.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             OR try_strptime(o.OrderDate, '%d/%m/%Y') IS NULL THEN 'bad_date'
           WHEN o.CustomerID NOT IN (SELECT CustomerID FROM customers) THEN 'unknown_customer'
           WHEN o.ProductID NOT IN (SELECT ProductID FROM products) THEN 'unknown_product'
         END AS reason
  FROM raw_orders o
),
flagged_cents AS (
  SELECT *, CASE WHEN Profit IS NULL OR isnan(Profit) THEN 0
                 ELSE CAST(round(CAST(Profit AS DECIMAL(18, 4)), 2) * 100 AS BIGINT) END AS cents
  FROM flagged
),
copies AS (
  SELECT count(*) AS n, CASE WHEN any_value(profit) IS NULL OR isnan(any_value(profit)) THEN 0
                             ELSE CAST(round(CAST(any_value(profit) AS DECIMAL(18, 4)), 2) * 100 AS BIGINT) END AS cents
  FROM order_feed
  GROUP BY customer_id, discount, order_date, order_id, price, product_id, profit, quantity, row_id, ship_date, ship_mode
),
matched AS (
  SELECT f.cents, c.n * d.n AS n
  FROM flagged_cents f
  JOIN (SELECT CustomerID, count(*) AS n FROM customers GROUP BY ALL) c ON f.CustomerID = c.CustomerID
  JOIN (SELECT ProductID, count(*) AS n FROM products GROUP BY ALL) d ON f.ProductID = d.ProductID
  WHERE f.reason IS NULL
),
ranked AS (
  SELECT CAST(round(Profit * 100) AS BIGINT) AS cents,
         row_number() OVER (PARTITION BY Year, Category, "Sub-Category", CustomerName ORDER BY Profit DESC) AS place
  FROM enriched
),
steps AS (
  SELECT 1 AS step, 'landed' AS name, sum(n) AS n, sum(n * cents) AS cents FROM copies
  UNION ALL SELECT 2, 'repeats', -sum(n - 1), -sum((n - 1) * cents) FROM copies
  UNION ALL
  SELECT r.step, r.name, -count(f.reason), -sum(f.cents)
  FROM (VALUES (3, 'null_field'), (4, 'nan_value'), (5, 'bad_date'), (6, 'unknown_customer'), (7, 'unknown_product')) r(step, name)
  LEFT JOIN flagged_cents f ON f.reason = r.name GROUP BY r.step, r.name
  UNION ALL SELECT 8, 'fanout', sum(n - 1), sum((n - 1) * cents) FROM matched
  UNION ALL SELECT 9, 'below_maximum', -count(*), -sum(cents) FROM ranked WHERE place > 1
  UNION ALL SELECT 10, 'reported', count(*), sum(cents) FROM ranked WHERE place = 1
)
SELECT step, name, CAST(coalesce(n, 0) AS BIGINT) AS rows, CAST(coalesce(cents, 0) AS DOUBLE) / 100 AS profit FROM steps
