WITH upd_n AS (
  SELECT src_line,
    nullif(lower(regexp_replace(customer_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS customer_id,
    nullif(lower(regexp_replace(customer_unique_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS customer_unique_id,
    coalesce(nullif(upper(regexp_replace(customer_city, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'UNKNOWN_CITY') AS customer_city,
    coalesce(nullif(lower(regexp_replace(customer_state, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'unknown_state') AS customer_state
  FROM shopper_updates
),
upd_people AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY src_line) AS rn
    FROM upd_n WHERE customer_unique_id IS NOT NULL) WHERE rn = 1
)
SELECT u.customer_unique_id,
  CASE WHEN c.customer_key IS NULL THEN 'insert'
       WHEN u.customer_city IS DISTINCT FROM c.customer_city OR u.customer_state IS DISTINCT FROM c.customer_state THEN 'update'
       ELSE 'unchanged' END AS change,
  c.customer_key
FROM upd_people u LEFT JOIN dim_customer c ON c.customer_unique_id = u.customer_unique_id
