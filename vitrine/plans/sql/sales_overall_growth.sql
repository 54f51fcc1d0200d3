WITH s AS (SELECT *, CAST(sales AS DOUBLE) AS v, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS idx FROM monthly_series)
SELECT arg_min(year_month, idx) AS first_month, arg_max(year_month, idx) AS last_month,
  arg_min(v, idx) AS first_sales, arg_max(v, idx) AS last_sales,
  (arg_max(v, idx) - arg_min(v, idx)) / nullif(arg_min(v, idx), 0) * 100 AS growth_pct
FROM s HAVING count(*) > 0
