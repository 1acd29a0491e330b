SELECT 'customer' AS kind, CustomerID AS id, count(*) AS lines
FROM prepared WHERE Year IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM customers)
GROUP BY CustomerID
UNION ALL
SELECT 'product', ProductID, count(*)
FROM prepared WHERE Year IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM products)
GROUP BY ProductID
