WITH cells AS (
  SELECT 'shoppers' AS table_name, unnest(['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']) AS column_name,
    unnest([customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state]) AS value FROM shoppers
  UNION ALL
  SELECT 'shopper_updates' AS table_name, unnest(['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']) AS column_name,
    unnest([customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state]) AS value FROM shopper_updates
  UNION ALL
  SELECT 'sellers' AS table_name, unnest(['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']) AS column_name,
    unnest([seller_id, seller_zip_code_prefix, seller_city, seller_state]) AS value FROM sellers
  UNION ALL
  SELECT 'products' AS table_name, unnest(['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght', 'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm']) AS column_name,
    unnest([product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm]) AS value FROM products
  UNION ALL
  SELECT 'shop_orders' AS table_name, unnest(['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date']) AS column_name,
    unnest([order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date]) AS value FROM shop_orders
  UNION ALL
  SELECT 'order_lines' AS table_name, unnest(['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value']) AS column_name,
    unnest([order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value]) AS value FROM order_lines
  UNION ALL
  SELECT 'reviews' AS table_name, unnest(['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message', 'review_creation_date', 'review_answer_timestamp']) AS column_name,
    unnest([review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp]) AS value FROM reviews
),
found AS (
  SELECT table_name, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT table_name, column_name, value, n FROM found
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) = 1
)
SELECT c.table_name, c.column_name, count(*) AS rows, count(*) FILTER (c.value IS NULL) AS nulls,
  count(*) FILTER (regexp_full_match(c.value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks, count(DISTINCT c.value) AS distinct_values,
  CAST(max(length(c.value)) AS INTEGER) AS longest, any_value(t.value) AS top_value, coalesce(any_value(t.n), 0) AS top_count
FROM cells c LEFT JOIN top t ON t.table_name = c.table_name AND t.column_name = c.column_name
GROUP BY c.table_name, c.column_name
