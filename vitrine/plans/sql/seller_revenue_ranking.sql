WITH j AS (
  SELECT s.seller_id, f.order_id, f.total_price FROM fact_order_items f JOIN dim_seller s ON s.seller_key = f.seller_key),
per AS (
  SELECT seller_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT order_id) AS orders FROM j GROUP BY seller_id)
SELECT seller_id, revenue, orders, CAST(revenue AS DOUBLE) / (SELECT CAST(sum(total_price) AS DOUBLE) FROM j) * 100 AS share,
  CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM per
