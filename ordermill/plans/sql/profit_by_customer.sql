SELECT CustomerName, CAST(sum(CAST(round(Profit * 100) AS BIGINT)) AS DOUBLE) / 100 AS Profit
FROM master GROUP BY CustomerName ORDER BY CustomerName
