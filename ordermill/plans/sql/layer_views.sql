-- The layers as common table expressions over the landed tables (DuckDB dialect).
raw_orders AS (
  SELECT DISTINCT customer_id AS CustomerID, discount AS Discount, order_date AS OrderDate,
         order_id AS OrderID, price AS Price, product_id AS ProductID, profit AS Profit,
         quantity AS Quantity, row_id AS RowID, ship_date AS ShipDate, ship_mode AS ShipMode
  FROM order_feed
),
raw_products AS (
  SELECT DISTINCT product_id AS ProductID, category AS Category, sub_category AS "Sub-Category",
         product_name AS ProductName, state AS State, price_per_product AS Priceperproduct
  FROM product_catalog
),
raw_customers AS (
  SELECT customer_id AS CustomerID, customer_name AS CustomerName, email, phone, address,
         segment AS Segment, country AS Country, city AS City, state AS State,
         postal_code AS PostalCode, region AS Region
  FROM customer_roster
),
customers AS (
  SELECT regexp_replace(CustomerName, '[^''A-Za-z]+', '', 'g') AS CustomerName, Country, CustomerID
  FROM (SELECT DISTINCT CustomerName, Country, CustomerID FROM raw_customers) t
  WHERE CustomerName IS NOT NULL AND Country IS NOT NULL AND CustomerID IS NOT NULL
),
products AS (
  SELECT Category, "Sub-Category", ProductID FROM raw_products
  WHERE Category IS NOT NULL AND "Sub-Category" IS NOT NULL AND ProductID IS NOT NULL
),
prepared AS (
  SELECT CustomerID, Discount, OrderDate, OrderID, Price, ProductID,
         CAST(round(CAST(Profit AS DECIMAL(18, 4)), 2) AS DOUBLE) AS Profit,
         Quantity, RowID, ShipDate, ShipMode,
         CAST(CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN year(try_strptime(OrderDate, '%d/%m/%Y')) END AS INTEGER) AS Year
  FROM raw_orders
  WHERE CustomerID IS NOT NULL AND Discount IS NOT NULL AND OrderDate IS NOT NULL
    AND OrderID IS NOT NULL AND Price IS NOT NULL AND ProductID IS NOT NULL
    AND Profit IS NOT NULL AND Quantity IS NOT NULL AND RowID IS NOT NULL
    AND ShipDate IS NOT NULL AND ShipMode IS NOT NULL
    AND NOT isnan(Discount) AND NOT isnan(Price) AND NOT isnan(Profit)
),
enriched AS (
  SELECT p.ProductID, p.CustomerID, p.Discount, p.OrderDate, p.OrderID, p.Price, p.Profit,
         p.Quantity, p.RowID, p.ShipDate, p.ShipMode, p.Year, c.CustomerName, c.Country,
         d.Category, d."Sub-Category"
  FROM prepared p
  JOIN customers c ON p.CustomerID = c.CustomerID
  JOIN products d ON p.ProductID = d.ProductID
  WHERE p.Year IS NOT NULL
),
master AS (
  SELECT Year, Category AS Product_Category, "Sub-Category" AS Product_Sub_Category,
         CustomerName, max(Profit) AS Profit
  FROM enriched
  GROUP BY Year, Category, "Sub-Category", CustomerName
)
