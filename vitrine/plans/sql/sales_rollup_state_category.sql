SELECT c.customer_state, p.product_category_name, CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_sales
FROM fact_order_items f JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_product p ON p.product_key = f.product_key
GROUP BY ROLLUP (c.customer_state, p.product_category_name)
ORDER BY c.customer_state ASC NULLS LAST, total_sales DESC NULLS FIRST
