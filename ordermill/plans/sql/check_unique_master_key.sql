SELECT 'order_master' AS table_name, 'unique_key' AS rule,
       'Year,Product_Category,CustomerName,Product_Sub_Category' AS column_name,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT count(*) AS n FROM master GROUP BY Year, Product_Category, CustomerName, Product_Sub_Category) t
