WITH bought AS (
  SELECT f.customer_key, d.year * 12 + d.month - 1 AS month, f.total_price
  FROM fact_order_items f JOIN dim_customer c ON c.customer_key = f.customer_key JOIN dim_date d ON d.date_key = f.date_key
),
firsts AS (SELECT customer_key, min(month) AS first FROM bought GROUP BY customer_key),
sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first),
returns AS (
  SELECT first, month - first AS months_since, count(DISTINCT customer_key) AS buyers, coalesce(sum(total_price), 0) AS revenue
  FROM bought JOIN firsts USING (customer_key) GROUP BY first, month - first
)
SELECT printf('%d-%02d', first // 12, first % 12 + 1) AS cohort, CAST(months_since AS INTEGER), cohort_size, buyers,
  CAST((20000 * buyers + cohort_size) // (2 * cohort_size) AS DECIMAL(10,0)) / 100, revenue
FROM returns JOIN sizes USING (first)
