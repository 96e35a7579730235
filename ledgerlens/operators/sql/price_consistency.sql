WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
priced AS (
  SELECT l.product_unit_variant_id, CAST(date_trunc('week', CAST(o.order_date AS DATE)) AS DATE) AS week_start,
         o.company_id, CAST(l.selling_price * 100 AS HUGEINT) AS cents
  FROM live_lines l
  JOIN live_orders o ON l.order_id = o.id
  WHERE o.order_date >= TIMESTAMP '2025-04-24 00:00:00' AND o.order_date <= TIMESTAMP '2025-10-21 00:00:00'
    AND o.company_id IS NOT NULL AND l.selling_price IS NOT NULL
    AND l.product_unit_variant_id IN (SELECT id FROM products)
),
g AS (
  SELECT product_unit_variant_id, week_start, count(DISTINCT company_id) AS companies, count(*) AS lines,
         min(cents) AS lo, max(cents) AS hi, sum(cents) AS s
  FROM priced GROUP BY 1, 2
  HAVING count(DISTINCT company_id) >= 2
)
SELECT g.product_unit_variant_id, p.name AS product_name, g.week_start, g.companies, g.lines,
       CAST(lo AS DOUBLE) / 100 AS min_price,
       CAST(hi AS DOUBLE) / 100 AS max_price,
       sign(s) * CAST((2 * abs(s) + lines) // (2 * lines) AS DOUBLE) / 100 AS avg_price,
       CAST(hi - lo AS DOUBLE) / 100 AS price_spread,
       CASE WHEN lo = 0 THEN NULL
            ELSE CASE WHEN lo < 0 THEN -1 ELSE 1 END
                 * CAST((2 * (hi - lo) * 10000 + abs(lo)) // (2 * abs(lo)) AS DOUBLE) / 10000 END AS spread_ratio
FROM g JOIN products p ON g.product_unit_variant_id = p.id
