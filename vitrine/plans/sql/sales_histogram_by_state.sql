WITH bs AS (
  SELECT customer_state, year, month, printf('%d-%02d', year, month) AS year_month,
    CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS orders
  FROM sales_extract GROUP BY customer_state, year, month),
s AS (SELECT *, CAST(sales AS DOUBLE) AS v,
  CAST(row_number() OVER (PARTITION BY customer_state ORDER BY year, month) - 1 AS INTEGER) AS idx FROM bs),
r AS (SELECT customer_state, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM s GROUP BY customer_state),
b AS (SELECT s.customer_state,
        1 + (SELECT count(*) FROM range(1, 15) e(k) WHERE s.v >= r.lo + (r.hi - r.lo) / 15 * e.k) AS bin
      FROM s JOIN r ON r.customer_state = s.customer_state),
c AS (SELECT customer_state, bin, count(*) AS n FROM b GROUP BY customer_state, bin),
g AS (SELECT r.customer_state, CAST(k AS INTEGER) AS bin, lo, hi FROM r, range(1, 16) t(k))
SELECT g.customer_state, g.bin, g.lo + (g.hi - g.lo) / 15 * (g.bin - 1) AS bin_start,
  CASE WHEN g.bin = 15 THEN g.hi ELSE g.lo + (g.hi - g.lo) / 15 * g.bin END AS bin_end,
  coalesce(c.n, 0) AS months
FROM g LEFT JOIN c ON c.customer_state = g.customer_state AND c.bin = g.bin
