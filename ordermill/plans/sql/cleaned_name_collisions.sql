SELECT CustomerName, list_sort(list(DISTINCT CustomerID)) AS customer_ids, count(DISTINCT CustomerID) AS id_count
FROM customers GROUP BY CustomerName HAVING count(DISTINCT CustomerID) >= 2
