WITH flagged AS (
  SELECT o.*,
         CASE
           WHEN o.CustomerID IS NULL OR o.Discount IS NULL OR o.OrderDate IS NULL OR o.OrderID IS NULL
             OR o.Price IS NULL OR o.ProductID IS NULL OR o.Profit IS NULL OR o.Quantity IS NULL
             OR o.RowID IS NULL OR o.ShipDate IS NULL OR o.ShipMode IS NULL THEN 'null_field'
           WHEN isnan(o.Discount) OR isnan(o.Price) OR isnan(o.Profit) THEN 'nan_value'
           WHEN NOT regexp_full_match(o.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             OR try_strptime(o.OrderDate, '%d/%m/%Y') IS NULL THEN 'bad_date'
           WHEN o.CustomerID NOT IN (SELECT CustomerID FROM customers) THEN 'unknown_customer'
           WHEN o.ProductID NOT IN (SELECT ProductID FROM products) THEN 'unknown_product'
         END AS reason
  FROM raw_orders o
)
SELECT * FROM flagged WHERE reason IS NOT NULL
