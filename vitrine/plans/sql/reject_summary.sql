-- Rows set aside by the warehouse load, per source file and reason.
WITH counted AS (
  SELECT 'shoppers' AS source, 'missing_unique_id' AS reason,
    (SELECT count(*) FROM shoppers_n WHERE customer_unique_id IS NULL) AS rows
  UNION ALL
  SELECT 'shoppers', 'repeated_person',
    (SELECT count(*) FROM shoppers_n WHERE customer_unique_id IS NOT NULL) - (SELECT count(*) FROM people)
  UNION ALL
  SELECT 'sellers', 'missing_id', (SELECT count(*) FROM sellers_n WHERE seller_id IS NULL)
  UNION ALL
  SELECT 'sellers', 'duplicate_id',
    (SELECT count(*) FROM sellers_n WHERE seller_id IS NOT NULL) - (SELECT count(*) FROM dim_seller)
  UNION ALL
  SELECT 'products', 'bad_id', (SELECT count(*) FROM products_n WHERE product_id IS NULL OR product_id = '""')
  UNION ALL
  SELECT 'order_lines', 'missing_id', (SELECT count(*) FROM item_rejects)
  UNION ALL
  SELECT 'shop_orders', 'not_delivered',
    (SELECT count(*) FROM order_ctx WHERE order_status IS DISTINCT FROM 'delivered')
  UNION ALL
  SELECT 'shop_orders', 'missing_id', (SELECT count(*) FROM orders_n WHERE order_id IS NULL)
)
SELECT source, reason, CAST(rows AS BIGINT) AS rows FROM counted WHERE rows > 0
