SELECT d.order_id, c.customer_state, p.product_category_name, d.review_score, i.total_price
FROM fact_delivery d JOIN fact_order_items i ON i.order_id = d.order_id
JOIN dim_customer c ON c.customer_key = d.customer_key
JOIN dim_product p ON p.product_key = i.product_key
WHERE d.review_score >= 4 AND i.total_price > (SELECT avg(total_price) FROM fact_order_items)
ORDER BY i.total_price DESC
