-- Delivered orders, late deliveries and the late percentage per purchase month.
SELECT d.year, d.month, count(*) AS deliveries,
  count(*) FILTER (WHERE f.is_late) AS late_deliveries,
  CAST(round(CAST(count(*) FILTER (WHERE f.is_late) AS DECIMAL(38,10)) * 100 / count(*), 2) AS DECIMAL(5,2)) AS late_rate
FROM fact_delivery f JOIN dim_date d ON d.date_key = f.date_key_purchase
GROUP BY d.year, d.month
