WITH s AS (SELECT *, CAST(sales AS DOUBLE) AS v, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS idx FROM monthly_series),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM s HAVING count(*) > 0),
b AS (SELECT 1 + (SELECT count(*) FROM range(1, 15) e(k) WHERE s.v >= r.lo + (r.hi - r.lo) / 15 * e.k) AS bin FROM s, r),
g AS (SELECT CAST(k AS INTEGER) AS bin, lo, hi FROM range(1, 16) t(k), r)
SELECT g.bin, g.lo + (g.hi - g.lo) / 15 * (g.bin - 1) AS bin_start,
  CASE WHEN g.bin = 15 THEN g.hi ELSE g.lo + (g.hi - g.lo) / 15 * g.bin END AS bin_end,
  (SELECT count(*) FROM b WHERE b.bin = g.bin) AS months
FROM g ORDER BY g.bin
