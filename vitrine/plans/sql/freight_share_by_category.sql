-- Item value, freight and freight's percentage of the total per product category,
-- over lines with both amounts present.
SELECT p.product_category_name, count(*) AS items,
  CAST(sum(f.item_price) AS DECIMAL(28,2)) AS item_value,
  CAST(sum(f.freight_price) AS DECIMAL(28,2)) AS freight_value,
  CAST(sum(f.freight_price) AS DOUBLE)
    / nullif(CAST(sum(f.item_price) + sum(f.freight_price) AS DOUBLE), 0) * 100 AS freight_share
FROM fact_order_items f JOIN dim_product p ON p.product_key = f.product_key
WHERE f.item_price IS NOT NULL AND f.freight_price IS NOT NULL
GROUP BY p.product_category_name
