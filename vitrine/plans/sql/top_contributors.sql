WITH cat AS (
  SELECT product_category_name AS name, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue FROM sales_extract GROUP BY 1),
st AS (
  SELECT customer_state AS name, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue FROM sales_extract GROUP BY 1),
tot AS (SELECT CAST(coalesce(sum(total_price), 0) AS DOUBLE) AS t FROM sales_extract)
SELECT * FROM (SELECT 'category' AS dimension, name, revenue, CAST(revenue AS DOUBLE) / nullif(t, 0) * 100 AS share
               FROM cat, tot ORDER BY revenue DESC, name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'state' AS dimension, name, revenue, CAST(revenue AS DOUBLE) / nullif(t, 0) * 100 AS share
               FROM st, tot ORDER BY revenue DESC, name LIMIT 1)
