-- The row at position 50 of the missing-id seller rejects and at position 10
-- of the duplicate-seller log, both numbered in file order.
WITH seller_missing AS (
  SELECT 'missing_id' AS log, CAST(row_number() OVER (ORDER BY s.src_line) AS INTEGER) AS position,
    s.src_line, s.seller_id, s.seller_city, s.seller_state
  FROM sellers s JOIN sellers_n n ON n.src_line = s.src_line
  WHERE n.seller_id IS NULL
),
seller_dups AS (
  SELECT 'duplicate' AS log, CAST(row_number() OVER (ORDER BY s.src_line) AS INTEGER) AS position,
    s.src_line, s.seller_id, s.seller_city, s.seller_state
  FROM sellers s
  JOIN (SELECT src_line, row_number() OVER (PARTITION BY seller_id ORDER BY src_line) AS rn
        FROM sellers_n WHERE seller_id IS NOT NULL) d ON d.src_line = s.src_line
  WHERE d.rn > 1
)
SELECT * FROM seller_missing WHERE position = 50
UNION ALL
SELECT * FROM seller_dups WHERE position = 10
