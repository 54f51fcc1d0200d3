WITH held AS (
  SELECT 'customer_missing_id' AS file, src_line,
    unnest(['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']) AS column_name,
    unnest([customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state]) AS value
  FROM shoppers WHERE src_line IN (SELECT src_line FROM shoppers_n WHERE customer_unique_id IS NULL)
  UNION ALL
  SELECT CASE WHEN n.seller_id IS NULL THEN 'seller_missing_id' ELSE 'seller_duplicate' END, s.src_line,
    unnest(['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']),
    unnest([s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state])
  FROM sellers s JOIN sellers_n n USING (src_line)
  WHERE n.seller_id IS NULL OR n.src_line > (SELECT min(f.src_line) FROM sellers_n f WHERE f.seller_id = n.seller_id)
  UNION ALL
  SELECT 'product_bad_id', src_line,
    unnest(['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght', 'product_photos_qty',
            'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm']),
    unnest([product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
            product_weight_g, product_length_cm, product_height_cm, product_width_cm])
  FROM products WHERE src_line IN (SELECT src_line FROM products_n WHERE product_id IS NULL OR product_id = '""')
  UNION ALL
  SELECT 'order_line_missing_id', src_line,
    unnest(['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value']),
    unnest([order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value])
  FROM order_lines WHERE src_line IN (SELECT src_line FROM item_rejects)
)
SELECT file, src_line, column_name,
  nullif(CASE WHEN file IN ('product_bad_id', 'order_line_missing_id')
    THEN regexp_replace(value, '[^\x{0}-\x{7F}\x{A0}-\x{FF}€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g') ELSE value END, '') AS value
FROM held
