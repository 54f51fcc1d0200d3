SELECT c.customer_state, CAST(sum(f.total_price) AS DOUBLE) / count(DISTINCT f.order_id) AS avg_order_value
FROM fact_order_items f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_state ORDER BY avg_order_value DESC NULLS FIRST
