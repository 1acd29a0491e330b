SELECT Category, "Sub-Category", ProductID FROM products
