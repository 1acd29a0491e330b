WITH c AS (
  SELECT CustomerID AS id, count(*) AS dim_rows, count(DISTINCT (CustomerName, Country)) AS distinct_rows
  FROM customers GROUP BY CustomerID HAVING count(*) >= 2
),
p AS (
  SELECT ProductID AS id, count(*) AS dim_rows, count(DISTINCT (Category, "Sub-Category")) AS distinct_rows
  FROM products GROUP BY ProductID HAVING count(*) >= 2
),
lc AS (SELECT CustomerID AS id, count(*) AS n FROM prepared WHERE Year IS NOT NULL GROUP BY CustomerID),
lp AS (SELECT ProductID AS id, count(*) AS n FROM prepared WHERE Year IS NOT NULL GROUP BY ProductID)
SELECT 'customer' AS kind, c.id, c.dim_rows, c.distinct_rows, CAST(coalesce(lc.n, 0) AS BIGINT) AS order_lines
FROM c LEFT JOIN lc ON c.id = lc.id
UNION ALL
SELECT 'product', p.id, p.dim_rows, p.distinct_rows, CAST(coalesce(lp.n, 0) AS BIGINT)
FROM p LEFT JOIN lp ON p.id = lp.id
