SELECT Year, Product_Category, Product_Sub_Category, CustomerName, Profit FROM master
