WITH s AS (SELECT *, CAST(sales AS DOUBLE) AS v, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS idx FROM monthly_series)
SELECT year_month, v AS sales, avg(v) OVER (ORDER BY idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sales_ma_3 FROM s
