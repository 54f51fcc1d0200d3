SELECT * FROM sales_extract
