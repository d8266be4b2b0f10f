SELECT * FROM sales_base
