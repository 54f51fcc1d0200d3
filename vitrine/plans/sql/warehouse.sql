-- Reference definition of the warehouse load in DuckDB SQL, over the raw
-- tables registered as views under their own names. Each analytical
-- reference query is appended to these common table expressions.
WITH
shoppers_n AS (
  SELECT src_line,
    nullif(lower(regexp_replace(customer_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS customer_id,
    nullif(lower(regexp_replace(customer_unique_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS customer_unique_id,
    coalesce(nullif(upper(regexp_replace(customer_city, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'UNKNOWN_CITY') AS customer_city,
    coalesce(nullif(lower(regexp_replace(customer_state, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'unknown_state') AS customer_state
  FROM shoppers
),
people AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_line) AS rn
    FROM shoppers_n WHERE customer_unique_id IS NOT NULL) WHERE rn = 1
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS customer_key,
    customer_id, customer_unique_id, customer_city, customer_state
  FROM people
),
sellers_n AS (
  SELECT src_line,
    nullif(lower(regexp_replace(seller_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS seller_id,
    coalesce(nullif(upper(regexp_replace(seller_city, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'UNKNOWN_CITY') AS seller_city,
    coalesce(nullif(lower(regexp_replace(seller_state, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'unknown_state') AS seller_state
  FROM sellers
),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key, seller_id, seller_city, seller_state
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY src_line) AS rn
        FROM sellers_n WHERE seller_id IS NOT NULL) WHERE rn = 1
),
products_n AS (
  SELECT src_line,
    nullif(lower(regexp_replace(product_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS product_id,
    coalesce(nullif(lower(regexp_replace(product_category_name, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'unknown') AS product_category_name
  FROM products
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY src_line) AS BIGINT) AS product_key, product_id, product_category_name
  FROM products_n WHERE product_id IS NOT NULL AND product_id <> '""'
),
dim_date AS (
  SELECT CAST(datediff('day', DATE '2016-01-01', d) + 1 AS BIGINT) AS date_key, d AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
    strftime(d, '%B') AS month_name, strftime(d, '%A') AS weekday
  FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
orders_n AS (
  SELECT src_line,
    nullif(lower(regexp_replace(order_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS order_id,
    nullif(lower(regexp_replace(customer_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS customer_id,
    order_status,
    substr(regexp_replace(order_purchase_timestamp, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 10) AS purchase_text,
    substr(regexp_replace(order_estimated_delivery_date, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 10) AS estimated_text,
    substr(regexp_replace(order_delivered_customer_date, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 10) AS delivered_text
  FROM shop_orders
),
orders_last AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(purchase_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(purchase_text, '%Y-%m-%d') AS DATE) END AS purchase_date,
    CASE WHEN regexp_full_match(estimated_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(estimated_text, '%Y-%m-%d') AS DATE) END AS estimated_date,
    CASE WHEN regexp_full_match(delivered_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(delivered_text, '%Y-%m-%d') AS DATE) END AS delivered_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_line DESC) AS rn
        FROM orders_n WHERE order_id IS NOT NULL) WHERE rn = 1
),
accounts_last AS (
  SELECT customer_id, customer_unique_id
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_line DESC) AS rn
        FROM shoppers_n WHERE customer_id IS NOT NULL) WHERE rn = 1
),
order_ctx AS (
  SELECT o.order_id, a.customer_unique_id, c.customer_key, o.order_status,
    o.purchase_date, o.estimated_date, o.delivered_date
  FROM orders_last o
  LEFT JOIN accounts_last a ON a.customer_id = o.customer_id
  LEFT JOIN dim_customer c ON c.customer_unique_id = a.customer_unique_id
),
lines_n AS (
  SELECT src_line, order_id AS raw_order_id, order_item_id AS raw_order_item_id, product_id AS raw_product_id,
    seller_id AS raw_seller_id, shipping_limit_date AS raw_shipping_limit_date, price AS raw_price,
    freight_value AS raw_freight_value,
    nullif(lower(regexp_replace(order_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS order_id,
    nullif(lower(regexp_replace(product_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS product_id,
    nullif(lower(regexp_replace(seller_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS seller_id,
    regexp_replace(order_item_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item_text,
    regexp_extract(regexp_replace(price, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(\d+(?:\.\d{1,3})?)', 1) AS price_text,
    regexp_extract(regexp_replace(freight_value, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(\d+(?:\.\d{1,3})?)', 1) AS freight_text
  FROM order_lines
),
lines_ctx AS (
  SELECT l.*, x.customer_unique_id, x.customer_key, x.purchase_date
  FROM lines_n l LEFT JOIN order_ctx x ON x.order_id = l.order_id
),
item_rejects AS (
  SELECT src_line FROM lines_ctx
  WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR customer_unique_id IS NULL
),
items_typed AS (
  SELECT l.order_id, l.customer_key, l.seller_id, l.product_id, l.purchase_date,
    CASE WHEN regexp_full_match(item_text, '[+-]?\d+') THEN TRY_CAST(item_text AS INTEGER) END AS order_item_id,
    CAST(round(TRY_CAST(nullif(price_text, '') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS item_price,
    CAST(round(TRY_CAST(nullif(freight_text, '') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS freight_price
  FROM lines_ctx l
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
fact_order_items AS (
  SELECT t.order_id, t.customer_key, s.seller_key, p.product_key, d.date_key, t.order_item_id,
    t.item_price, t.freight_price, CAST(t.item_price + t.freight_price AS DECIMAL(18,2)) AS total_price
  FROM items_typed t
  LEFT JOIN dim_seller s ON s.seller_id = t.seller_id
  LEFT JOIN (SELECT product_id, max(product_key) AS product_key FROM dim_product GROUP BY product_id) p
    ON p.product_id = t.product_id
  LEFT JOIN dim_date d ON d.full_date = t.purchase_date
),
reviews_n AS (
  SELECT src_line,
    nullif(lower(regexp_replace(order_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS order_id,
    nullif(lower(regexp_replace(review_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS review_id,
    regexp_replace(review_score, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS score_text,
    review_comment_message,
    substr(regexp_replace(review_creation_date, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 10) AS created_text
  FROM reviews
),
review_last AS (
  SELECT order_id, review_id,
    CASE WHEN regexp_full_match(score_text, '[+-]?\d+') THEN TRY_CAST(score_text AS INTEGER) END AS review_score,
    review_comment_message,
    CASE WHEN regexp_full_match(created_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(created_text, '%Y-%m-%d') AS DATE) END AS review_creation_date,
    reviews_seen
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_line DESC) AS rn,
          count(*) OVER (PARTITION BY order_id) AS reviews_seen
        FROM reviews_n WHERE order_id IS NOT NULL) WHERE rn = 1
),
fact_delivery AS (
  SELECT o.order_id, o.customer_key, dp.date_key AS date_key_purchase, de.date_key AS date_key_estimated,
    dd.date_key AS date_key_delivered,
    CAST(datediff('day', o.purchase_date, o.delivered_date) AS INTEGER) AS delivery_time_days,
    coalesce(o.delivered_date > o.estimated_date, false) AS is_late,
    r.review_score, r.review_comment_message
  FROM order_ctx o
  LEFT JOIN dim_date dp ON dp.full_date = o.purchase_date
  LEFT JOIN dim_date de ON de.full_date = o.estimated_date
  LEFT JOIN dim_date dd ON dd.full_date = o.delivered_date
  LEFT JOIN review_last r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered'
),
sales_extract AS (
  SELECT f.order_id, f.total_price, c.customer_state, p.product_category_name, d.full_date, d.year, d.month, d.month_name
  FROM fact_order_items f
  JOIN dim_customer c ON c.customer_key = f.customer_key
  JOIN dim_product p ON p.product_key = f.product_key
  JOIN dim_date d ON d.date_key = f.date_key
),
monthly_series AS (
  SELECT year, month, month_name, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS sales,
    count(DISTINCT order_id) AS orders, printf('%d-%02d', year, month) AS year_month
  FROM sales_extract GROUP BY year, month, month_name
)
