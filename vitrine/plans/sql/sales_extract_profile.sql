SELECT count(*) AS row_count, min(full_date) AS first_date, max(full_date) AS last_date FROM sales_extract
