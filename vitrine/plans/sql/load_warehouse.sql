-- Rows written and rows sent to reject or duplicate outputs, per warehouse table.
SELECT 'dim_date' AS table_name, CAST((SELECT count(*) FROM dim_date) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS rejected_rows
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM shoppers_n WHERE customer_unique_id IS NULL)
UNION ALL
SELECT 'dim_seller', (SELECT count(*) FROM dim_seller), (SELECT count(*) FROM sellers_n) - (SELECT count(*) FROM dim_seller)
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM products_n WHERE product_id IS NULL OR product_id = '""')
UNION ALL
SELECT 'fact_order_items', (SELECT count(*) FROM fact_order_items), (SELECT count(*) FROM item_rejects)
UNION ALL
SELECT 'fact_delivery', (SELECT count(*) FROM fact_delivery), 0
