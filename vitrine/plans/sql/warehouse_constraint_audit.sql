-- One violation count per primary and foreign key of the star schema.
SELECT 'pk_dim_customer' AS constraint_name, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT customer_key AS k, count(*) AS n FROM dim_customer GROUP BY customer_key)
UNION ALL
SELECT 'pk_dim_seller' AS constraint_name, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT seller_key AS k, count(*) AS n FROM dim_seller GROUP BY seller_key)
UNION ALL
SELECT 'pk_dim_product' AS constraint_name, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT product_key AS k, count(*) AS n FROM dim_product GROUP BY product_key)
UNION ALL
SELECT 'pk_dim_date' AS constraint_name, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT date_key AS k, count(*) AS n FROM dim_date GROUP BY date_key)
UNION ALL
SELECT 'fk_fact_order_items_customer_key', CAST(count(*) AS BIGINT)
FROM fact_order_items WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
UNION ALL
SELECT 'fk_fact_order_items_seller_key', CAST(count(*) AS BIGINT)
FROM fact_order_items WHERE seller_key IS NOT NULL AND seller_key NOT IN (SELECT seller_key FROM dim_seller WHERE seller_key IS NOT NULL)
UNION ALL
SELECT 'fk_fact_order_items_product_key', CAST(count(*) AS BIGINT)
FROM fact_order_items WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)
UNION ALL
SELECT 'fk_fact_order_items_date_key', CAST(count(*) AS BIGINT)
FROM fact_order_items WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
UNION ALL
SELECT 'fk_fact_delivery_customer_key', CAST(count(*) AS BIGINT)
FROM fact_delivery WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
UNION ALL
SELECT 'fk_fact_delivery_date_key_purchase', CAST(count(*) AS BIGINT)
FROM fact_delivery WHERE date_key_purchase IS NOT NULL AND date_key_purchase NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
UNION ALL
SELECT 'fk_fact_delivery_date_key_estimated', CAST(count(*) AS BIGINT)
FROM fact_delivery WHERE date_key_estimated IS NOT NULL AND date_key_estimated NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
UNION ALL
SELECT 'fk_fact_delivery_date_key_delivered', CAST(count(*) AS BIGINT)
FROM fact_delivery WHERE date_key_delivered IS NOT NULL AND date_key_delivered NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
