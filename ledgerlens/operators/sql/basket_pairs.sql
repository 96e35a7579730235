WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
b AS (
  SELECT DISTINCT l.order_id, l.product_unit_variant_id AS p
  FROM live_lines l JOIN live_orders o ON l.order_id = o.id WHERE o.order_date >= TIMESTAMP '2025-04-24 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
),
n AS (SELECT count(DISTINCT order_id) AS all_orders FROM b),
single AS (SELECT p, count(*) AS k FROM b GROUP BY 1),
pairs AS (
  SELECT x.p AS product_a, y.p AS product_b, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT product_a, product_b, together AS orders_together, sa.k AS orders_a, sb.k AS orders_b,
       CAST(together AS DOUBLE) * (SELECT all_orders FROM n) / (CAST(sa.k AS DOUBLE) * sb.k) AS lift
FROM pairs JOIN single sa ON sa.p = product_a JOIN single sb ON sb.p = product_b
