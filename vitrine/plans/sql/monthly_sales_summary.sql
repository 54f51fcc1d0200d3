WITH s AS (SELECT *, CAST(sales AS DOUBLE) AS v, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS idx FROM monthly_series)
SELECT sum(v) AS total_sales, count(*) AS months, avg(v) AS mean_sales, median(v) AS median_sales,
  stddev_samp(v) AS std_sales, min(v) AS min_sales, max(v) AS max_sales FROM s
