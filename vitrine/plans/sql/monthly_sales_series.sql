SELECT * FROM monthly_series ORDER BY year, month
