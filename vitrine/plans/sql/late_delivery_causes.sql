WITH carrier AS (
  SELECT n.order_id, substr(regexp_replace(o.order_delivered_carrier_date, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), 1, 10) AS handover_text
  FROM shop_orders o JOIN orders_n n USING (src_line)
  WHERE n.order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.order_id ORDER BY src_line DESC) = 1
),
limits AS (
  SELECT order_id, seller_id,
    max(CASE WHEN regexp_full_match(limit_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(limit_text, '%Y-%m-%d') AS DATE) END) AS deadline
  FROM (SELECT order_id, seller_id, substr(regexp_replace(raw_shipping_limit_date, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), 1, 10) AS limit_text FROM lines_n)
  WHERE order_id IS NOT NULL AND seller_id IN (SELECT seller_id FROM dim_seller)
  GROUP BY order_id, seller_id
),
sent AS (
  SELECT l.seller_id, f.is_late, l.deadline,
    CASE WHEN regexp_full_match(c.handover_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(c.handover_text, '%Y-%m-%d') AS DATE) END AS handover
  FROM limits l JOIN fact_delivery f ON f.order_id = l.order_id LEFT JOIN carrier c ON c.order_id = l.order_id
)
SELECT seller_id, count(*) AS deliveries, count(*) FILTER (is_late) AS late_deliveries,
  count(*) FILTER (is_late AND handover > deadline) AS sent_late, count(*) FILTER (is_late AND handover <= deadline) AS sent_on_time,
  count(*) FILTER (is_late AND (handover IS NULL OR deadline IS NULL)) AS unknown
FROM sent GROUP BY seller_id
