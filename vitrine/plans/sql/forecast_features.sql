WITH s AS (SELECT *, CAST(sales AS DOUBLE) AS v, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS idx FROM monthly_series),
f0 AS (
  SELECT year_month, idx AS month_index, CAST(month AS INTEGER) AS month_of_year,
    lag(v, 1) OVER w AS sales_lag_1, lag(v, 2) OVER w AS sales_lag_2, lag(v, 3) OVER w AS sales_lag_3,
    avg(v) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sales_ma_3,
    v / nullif(lag(v, 1) OVER w, 0) - 1 AS sales_growth, CAST(orders AS BIGINT) AS orders, v AS sales
  FROM s WINDOW w AS (ORDER BY idx)),
feats AS (SELECT * FROM f0 WHERE sales_lag_1 IS NOT NULL AND sales_lag_2 IS NOT NULL AND sales_lag_3 IS NOT NULL
  AND sales_ma_3 IS NOT NULL AND sales_growth IS NOT NULL AND orders IS NOT NULL AND sales IS NOT NULL)
SELECT * FROM feats
