SELECT s.seller_id, d.year, d.month, CAST(sum(f.total_price) AS DECIMAL(28,2)) AS revenue,
  count(*) AS items, count(DISTINCT f.order_id) AS orders
FROM fact_order_items f JOIN dim_seller s ON s.seller_key = f.seller_key
JOIN dim_date d ON d.date_key = f.date_key GROUP BY s.seller_id, d.year, d.month
