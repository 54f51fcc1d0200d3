WITH bs AS (
  SELECT product_category_name, year, month, printf('%d-%02d', year, month) AS year_month,
    CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders
  FROM sales_extract GROUP BY product_category_name, year, month),
s AS (SELECT *, CAST(sales AS DOUBLE) AS v,
  CAST(row_number() OVER (PARTITION BY product_category_name ORDER BY year, month) - 1 AS INTEGER) AS idx FROM bs)
SELECT product_category_name, count(*) AS months, CASE WHEN count(*) > 1 THEN regr_slope(v, idx) END AS slope,
  CASE WHEN count(*) > 1 THEN regr_intercept(v, idx) END AS intercept
FROM s GROUP BY product_category_name
