SELECT Year, Product_Category, CAST(sum(CAST(round(Profit * 100) AS BIGINT)) AS DOUBLE) / 100 AS Profit
FROM master GROUP BY Year, Product_Category ORDER BY Year, Product_Category
