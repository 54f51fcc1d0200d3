SELECT p.product_category_name, count(*) AS items, count(DISTINCT d.order_id) AS orders,
  avg(d.review_score) AS avg_score
FROM fact_delivery d JOIN fact_order_items i ON i.order_id = d.order_id
JOIN dim_product p ON p.product_key = i.product_key GROUP BY p.product_category_name
