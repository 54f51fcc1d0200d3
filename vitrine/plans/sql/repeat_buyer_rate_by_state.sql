SELECT customer_state, count(*) AS buyers, count(*) FILTER (WHERE orders > 1) AS repeat_buyers,
  CAST(floor((20000.0 * count(*) FILTER (WHERE orders > 1) + count(*)) / (2 * count(*))) / 100 AS DECIMAL(5,2)) AS repeat_rate
FROM (SELECT c.customer_state, f.customer_key, count(DISTINCT f.order_id) AS orders
      FROM fact_order_items f JOIN dim_customer c ON c.customer_key = f.customer_key GROUP BY ALL)
GROUP BY customer_state
