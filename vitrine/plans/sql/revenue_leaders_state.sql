WITH per AS (
  SELECT customer_state, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue FROM sales_extract GROUP BY customer_state),
tot AS (SELECT CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS t FROM sales_extract)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_state) AS INTEGER) AS position, customer_state, revenue,
  CAST(revenue AS DOUBLE) / nullif(t, 0) * 100 AS share
FROM per, tot ORDER BY revenue DESC, customer_state LIMIT 5
