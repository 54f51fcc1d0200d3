-- Rows, missing and malformed identifiers for each id column of every raw file.
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(customer_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM shoppers))
UNION ALL
SELECT 'shoppers' AS table_name, 'customer_unique_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(customer_unique_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM shoppers))
UNION ALL
SELECT 'shopper_updates' AS table_name, 'customer_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(customer_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM shopper_updates))
UNION ALL
SELECT 'shopper_updates' AS table_name, 'customer_unique_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(customer_unique_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM shopper_updates))
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(seller_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM sellers))
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(product_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM products))
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(order_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM shop_orders))
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(customer_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM shop_orders))
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(order_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM order_lines))
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(product_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM order_lines))
UNION ALL
SELECT 'order_lines' AS table_name, 'seller_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(seller_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM order_lines))
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(review_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM reviews))
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, rows, missing, malformed,
  rows - missing - malformed AS valid
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[0-9a-f]{32}')
                         AND NOT regexp_full_match(v, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed
      FROM (SELECT nullif(lower(regexp_replace(order_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS v FROM reviews))
