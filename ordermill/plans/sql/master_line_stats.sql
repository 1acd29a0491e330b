SELECT Year, Category AS Product_Category, "Sub-Category" AS Product_Sub_Category, CustomerName,
       count(*) AS lines, max(Profit) AS max_profit, min(Profit) AS min_profit,
       CAST(sum(CAST(round(Profit * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_profit
FROM enriched GROUP BY Year, Category, "Sub-Category", CustomerName
