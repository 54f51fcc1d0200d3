WITH accounts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_line DESC) AS rn
                 FROM shoppers_n WHERE customer_id IS NOT NULL) WHERE rn = 1
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_line DESC) AS rn
                 FROM orders_n WHERE order_id IS NOT NULL) WHERE rn = 1
),
bought AS (
  SELECT a.customer_unique_id, o.purchase_date AS day, a.customer_city || chr(0) || a.customer_state AS address,
    a.customer_city, a.customer_state, l.src_line
  FROM latest l JOIN orders_last o ON o.order_id = l.order_id JOIN accounts a ON a.customer_id = l.customer_id
  WHERE a.customer_unique_id IS NOT NULL AND o.purchase_date IS NOT NULL
),
days AS (
  SELECT customer_unique_id, day, arg_max(address, src_line) AS address, arg_max(customer_city, src_line) AS city,
    arg_max(customer_state, src_line) AS state, count(*) AS orders
  FROM bought GROUP BY customer_unique_id, day
),
marked AS (
  SELECT *, CASE WHEN address = lag(address) OVER (PARTITION BY customer_unique_id ORDER BY day) THEN 0 ELSE 1 END AS moved FROM days
),
runs AS (SELECT *, sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY day) AS run FROM marked),
periods AS (
  SELECT customer_unique_id, run, min(day) AS valid_from, min(city) AS city, min(state) AS state, sum(orders) AS orders
  FROM runs GROUP BY customer_unique_id, run
)
SELECT customer_unique_id, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
  city, state, CAST(orders AS BIGINT)
FROM periods
