WITH bs AS (
  SELECT customer_state, year, month, printf('%d-%02d', year, month) AS year_month,
    CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders
  FROM sales_extract GROUP BY customer_state, year, month),
s AS (SELECT *, CAST(sales AS DOUBLE) AS v,
  CAST(row_number() OVER (PARTITION BY customer_state ORDER BY year, month) - 1 AS INTEGER) AS idx FROM bs)
SELECT customer_state, year, month, year_month, sales, orders FROM s
