WITH records AS (
  SELECT customer_id AS CustomerID, discount AS Discount, order_date AS OrderDate, order_id AS OrderID,
         price AS Price, product_id AS ProductID, profit AS Profit, quantity AS Quantity, row_id AS RowID,
         ship_date AS ShipDate, ship_mode AS ShipMode, min(landed_at) AS first_landed
  FROM order_feed
  GROUP BY customer_id, discount, order_date, order_id, price, product_id, profit, quantity, row_id,
           ship_date, ship_mode
),
lines AS (
  SELECT CustomerID, ProductID,
         CAST(round(CAST(Profit AS DECIMAL(18, 4)), 2) AS DOUBLE) AS Profit,
         CAST(year(try_strptime(OrderDate, '%d/%m/%Y')) AS INTEGER) AS Year,
         datediff('day', CAST(try_strptime(OrderDate, '%d/%m/%Y') AS DATE), CAST(first_landed AS DATE)) AS delay
  FROM records
  WHERE CustomerID IS NOT NULL AND Discount IS NOT NULL AND OrderDate IS NOT NULL
    AND OrderID IS NOT NULL AND Price IS NOT NULL AND ProductID IS NOT NULL
    AND Profit IS NOT NULL AND Quantity IS NOT NULL AND RowID IS NOT NULL
    AND ShipDate IS NOT NULL AND ShipMode IS NOT NULL
    AND NOT isnan(Discount) AND NOT isnan(Price) AND NOT isnan(Profit)
    AND regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(OrderDate, '%d/%m/%Y') IS NOT NULL
),
matched AS (
  SELECT * FROM lines
  WHERE CustomerID IN (SELECT CustomerID FROM customers) AND ProductID IN (SELECT ProductID FROM products)
),
counts AS (
  SELECT Year, count(*) AS lines, count(*) FILTER (WHERE delay >= 30) AS late_lines,
         CAST(max(delay) AS INTEGER) AS max_delay_days
  FROM matched GROUP BY Year
),
groups AS (
  SELECT l.Year, max(l.Profit) AS all_max, max(l.Profit) FILTER (WHERE l.delay < 30) AS on_time_max
  FROM lines l JOIN customers c ON l.CustomerID = c.CustomerID JOIN products p ON l.ProductID = p.ProductID
  GROUP BY l.Year, p.Category, p."Sub-Category", c.CustomerName
),
figures AS (
  SELECT Year, CAST(sum(CAST(round(all_max * 100) AS BIGINT)) AS DOUBLE) / 100 AS profit,
         CAST(coalesce(sum(CAST(round(on_time_max * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS on_time_profit
  FROM groups GROUP BY Year
)
SELECT c.Year, c.lines, CAST(c.late_lines AS BIGINT) AS late_lines, c.max_delay_days, f.profit, f.on_time_profit
FROM counts c JOIN figures f USING (Year)
ORDER BY c.Year
