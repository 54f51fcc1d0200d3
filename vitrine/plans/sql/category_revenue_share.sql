WITH per AS (
  SELECT product_category_name, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue FROM sales_extract GROUP BY product_category_name),
tot AS (SELECT CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS t FROM sales_extract)
SELECT product_category_name, revenue, CAST(revenue AS DOUBLE) / nullif(t, 0) * 100 AS share FROM per, tot
