SELECT p.CustomerID, p.Discount, p.OrderDate, p.OrderID, p.Price, p.ProductID, p.Profit,
       p.Quantity, p.RowID, p.ShipDate, p.ShipMode, p.Year, c.CustomerName, c.Country
FROM prepared p LEFT JOIN customers c ON p.CustomerID = c.CustomerID
