SELECT profit, CAST(round(CAST(profit AS DECIMAL(18, 4)), 2) AS DOUBLE) AS rounded
FROM (SELECT DISTINCT profit FROM order_feed WHERE profit IS NOT NULL AND NOT isnan(profit)) t
