SELECT p.CustomerID, p.Discount, p.OrderDate, p.OrderID, p.Price, p.ProductID, p.Profit,
       p.Quantity, p.RowID, p.ShipDate, p.ShipMode, p.Year, d.Category, d."Sub-Category"
FROM prepared p LEFT JOIN products d ON p.ProductID = d.ProductID
