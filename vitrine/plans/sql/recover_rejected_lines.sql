WITH upd_accounts AS (
  SELECT src_line,
    nullif(lower(regexp_replace(customer_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS customer_id,
    nullif(lower(regexp_replace(customer_unique_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS customer_unique_id
  FROM shopper_updates
),
upd_last AS (
  SELECT customer_id, arg_max(struct_pack(u := customer_unique_id), src_line).u AS customer_unique_id
  FROM upd_accounts WHERE customer_id IS NOT NULL GROUP BY customer_id
),
all_people AS (
  SELECT customer_unique_id, customer_key FROM dim_customer
  UNION ALL
  SELECT customer_unique_id, (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY customer_unique_id)
  FROM (SELECT DISTINCT customer_unique_id FROM upd_accounts WHERE customer_unique_id IS NOT NULL
        AND customer_unique_id NOT IN (SELECT customer_unique_id FROM dim_customer))
),
retried AS (
  SELECT l.*, coalesce(l.customer_unique_id, u.customer_unique_id) AS person,
    CAST(round(TRY_CAST(nullif(l.price_text, '') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2))
      + CAST(round(TRY_CAST(nullif(l.freight_text, '') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS total
  FROM lines_ctx l
  LEFT JOIN orders_last o ON o.order_id = l.order_id
  LEFT JOIN upd_last u ON u.customer_id = o.customer_id
  WHERE l.src_line IN (SELECT src_line FROM item_rejects)
)
SELECT r.src_line, r.order_id,
  r.order_id IS NOT NULL AND r.product_id IS NOT NULL AND r.seller_id IS NOT NULL AND r.person IS NOT NULL AS recovered,
  CASE WHEN recovered THEN p.customer_key END AS customer_key,
  CASE WHEN recovered THEN CAST(r.total AS DECIMAL(18,2)) END AS total_price
FROM retried r LEFT JOIN all_people p ON p.customer_unique_id = r.person
