SELECT c.customer_state, count(*) AS deliveries, count(d.delivery_time_days) AS timed,
  avg(d.delivery_time_days) AS avg_days, max(d.delivery_time_days) AS max_days
FROM fact_delivery d JOIN dim_customer c ON c.customer_key = d.customer_key GROUP BY c.customer_state
