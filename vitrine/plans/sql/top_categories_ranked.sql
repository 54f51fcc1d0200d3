WITH cat AS (
  SELECT p.product_category_name, CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue
  FROM fact_order_items f JOIN dim_product p ON p.product_key = f.product_key
  GROUP BY p.product_category_name)
SELECT product_category_name, total_revenue,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM cat ORDER BY revenue_rank, product_category_name LIMIT 10
