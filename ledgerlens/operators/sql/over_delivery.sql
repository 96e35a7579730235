WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
g AS (
  SELECT product_unit_variant_id, sum(coalesce(order_quantity, 0)) AS q, sum(coalesce(quantity_received, 0)) AS r
  FROM live_lines WHERE order_id IN (SELECT id FROM live_orders) GROUP BY 1
)
SELECT product_unit_variant_id, CAST(q AS DOUBLE) AS ordered_qty, CAST(r AS DOUBLE) AS received_qty,
       CAST(r - q AS DOUBLE) AS excess_qty
FROM g WHERE r > q
