SELECT CustomerName, Country, CustomerID FROM customers
