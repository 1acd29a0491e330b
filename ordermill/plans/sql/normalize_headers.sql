-- Source header field names of the landed tables, in landed column order.
WITH names(table_name, position, source_name) AS (
  VALUES ('order', 1, 'Customer ID'),
         ('order', 2, 'Discount'),
         ('order', 3, 'Order Date'),
         ('order', 4, 'Order ID'),
         ('order', 5, 'Price'),
         ('order', 6, 'Product ID'),
         ('order', 7, 'Profit'),
         ('order', 8, 'Quantity'),
         ('order', 9, 'Row ID'),
         ('order', 10, 'Ship Date'),
         ('order', 11, 'Ship Mode'),
         ('product', 1, 'Product ID'),
         ('product', 2, 'Category'),
         ('product', 3, 'Sub-Category'),
         ('product', 4, 'Product Name'),
         ('product', 5, 'State'),
         ('product', 6, 'Price per product'),
         ('customer', 1, 'Customer ID'),
         ('customer', 2, 'Customer Name'),
         ('customer', 3, 'email'),
         ('customer', 4, 'phone'),
         ('customer', 5, 'address'),
         ('customer', 6, 'Segment'),
         ('customer', 7, 'Country'),
         ('customer', 8, 'City'),
         ('customer', 9, 'State'),
         ('customer', 10, 'Postal Code'),
         ('customer', 11, 'Region')
),
renamed AS (SELECT *, replace(source_name, ' ', '') AS normalized FROM names)
SELECT table_name, CAST(position AS INTEGER) AS position, source_name, normalized,
       count(*) OVER (PARTITION BY table_name, normalized) > 1 AS collides
FROM renamed
