WITH per AS (
  SELECT c.customer_unique_id, max(d.full_date) AS last_purchase, count(DISTINCT f.order_id) AS orders,
    CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(28,2)) AS revenue
  FROM fact_order_items f JOIN dim_customer c ON c.customer_key = f.customer_key
  JOIN dim_date d ON d.date_key = f.date_key GROUP BY c.customer_unique_id)
SELECT customer_unique_id, last_purchase,
  CAST(datediff('day', last_purchase, max(last_purchase) OVER ()) AS INTEGER) AS recency_days, orders, revenue,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM per
