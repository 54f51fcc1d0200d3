WITH lost AS (
  SELECT 'rejected' AS outcome,
    CAST(round(TRY_CAST(nullif(price_text, '') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2))
    + CAST(round(TRY_CAST(nullif(freight_text, '') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) AS total_price
  FROM lines_ctx
  WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR customer_unique_id IS NULL
),
outcomes AS (
  SELECT CASE WHEN customer_key IS NULL THEN 'no_customer' WHEN product_key IS NULL THEN 'no_product'
      WHEN date_key IS NULL THEN 'no_date' WHEN total_price IS NULL THEN 'no_amount' ELSE 'reported' END AS outcome,
    total_price
  FROM fact_order_items
  UNION ALL SELECT * FROM lost
)
SELECT outcome, count(*) AS lines, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS amount
FROM outcomes GROUP BY outcome
