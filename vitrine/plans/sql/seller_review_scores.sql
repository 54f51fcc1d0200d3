WITH last_line AS (
  SELECT order_id, seller_id FROM (
    SELECT order_id, seller_id, row_number() OVER (PARTITION BY order_id ORDER BY src_line DESC) AS rn
    FROM lines_n WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT s.seller_id, count(*) AS deliveries, count(d.review_score) AS reviewed, avg(d.review_score) AS avg_score
FROM fact_delivery d JOIN last_line l ON l.order_id = d.order_id JOIN dim_seller s ON s.seller_id = l.seller_id
GROUP BY s.seller_id
