SELECT c.customer_state, count(*) AS total_deliveries,
  count(*) FILTER (WHERE NOT d.is_late) AS on_time_deliveries,
  CAST(round(CAST(count(*) FILTER (WHERE NOT d.is_late) AS DECIMAL(38,10)) * 100 / count(*), 2) AS DECIMAL(5,2)) AS on_time_rate
FROM fact_delivery d JOIN dim_customer c ON c.customer_key = d.customer_key
GROUP BY c.customer_state ORDER BY on_time_rate DESC, c.customer_state
