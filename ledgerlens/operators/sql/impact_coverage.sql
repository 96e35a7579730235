WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
g AS (
  SELECT l.product_unit_variant_id, count(*) AS lines, count(l.kgs_rescued) AS k, count(l.co2_tonnes) AS c
  FROM live_lines l WHERE l.order_id IN (SELECT id FROM live_orders) GROUP BY 1
)
SELECT product_unit_variant_id, lines,
       CAST((2 * k * 10000 + lines) // (2 * lines) AS DOUBLE) / 10000 AS kgs_share,
       CAST((2 * c * 10000 + lines) // (2 * lines) AS DOUBLE) / 10000 AS co2_share
FROM g
