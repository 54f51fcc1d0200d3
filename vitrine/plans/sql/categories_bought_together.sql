WITH held AS (
  SELECT DISTINCT f.order_id, p.product_category_name AS name
  FROM fact_order_items f JOIN dim_customer c ON c.customer_key = f.customer_key
  JOIN dim_product p ON p.product_key = f.product_key JOIN dim_date d ON d.date_key = f.date_key),
single AS (SELECT name, count(*) AS n FROM held GROUP BY name)
SELECT a.name AS category_a, b.name AS category_b, count(*) AS orders_together, x.n AS orders_a, y.n AS orders_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.name < b.name
JOIN single x ON x.name = a.name JOIN single y ON y.name = b.name
GROUP BY a.name, b.name, x.n, y.n
