WITH bs AS (
  SELECT customer_state, year, month, printf('%d-%02d', year, month) AS year_month,
    CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders
  FROM sales_extract GROUP BY customer_state, year, month),
s AS (SELECT *, CAST(sales AS DOUBLE) AS v,
  CAST(row_number() OVER (PARTITION BY customer_state ORDER BY year, month) - 1 AS INTEGER) AS idx FROM bs),
o AS (SELECT customer_state, (arg_max(v, idx) - arg_min(v, idx)) / nullif(arg_min(v, idx), 0) * 100 AS g
      FROM s GROUP BY customer_state)
SELECT s.customer_state, s.year_month, s.v AS sales,
  s.v / nullif(lag(s.v) OVER (PARTITION BY s.customer_state ORDER BY s.idx), 0) - 1 AS sales_growth,
  o.g AS overall_growth_pct
FROM s JOIN o ON o.customer_state = s.customer_state
