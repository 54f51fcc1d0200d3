SELECT printf('%d-%02d', year, month) AS year_month, customer_state, product_category_name,
  CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM sales_extract
GROUP BY CUBE (printf('%d-%02d', year, month), customer_state, product_category_name)
HAVING count(*) > 0
