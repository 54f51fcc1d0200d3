WITH s AS (SELECT *, CAST(sales AS DOUBLE) AS v, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS idx FROM monthly_series)
SELECT year_month, v AS sales, v / nullif(lag(v) OVER (ORDER BY idx), 0) - 1 AS sales_growth FROM s
