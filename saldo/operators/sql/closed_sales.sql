SELECT * FROM closed_sales
