WITH s AS (SELECT *, CAST(sales AS DOUBLE) AS v, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS idx FROM monthly_series)
SELECT year_month, idx AS month_index, v AS sales,
  CASE WHEN count(*) OVER () > 1 THEN regr_slope(v, idx) OVER () END AS slope,
  CASE WHEN count(*) OVER () > 1 THEN regr_intercept(v, idx) OVER () END AS intercept,
  CASE WHEN count(*) OVER () > 1 THEN regr_intercept(v, idx) OVER () + regr_slope(v, idx) OVER () * idx END AS fitted
FROM s
