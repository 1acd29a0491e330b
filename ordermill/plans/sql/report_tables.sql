SELECT report, Year, Product_Category, CustomerName, CAST(sum(CAST(round(Profit * 100) AS BIGINT)) AS DOUBLE) / 100 AS Profit
FROM (
  SELECT 'profit_by_year' AS report, Year, NULL AS Product_Category, NULL AS CustomerName, Profit FROM master
  UNION ALL SELECT 'profit_by_year_category', Year, Product_Category, NULL, Profit FROM master
  UNION ALL SELECT 'profit_by_customer', NULL, NULL, CustomerName, Profit FROM master
  UNION ALL SELECT 'profit_by_year_customer', Year, NULL, CustomerName, Profit FROM master
) t
GROUP BY report, Year, Product_Category, CustomerName
