WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL)
SELECT l.id, l.order_id, l.product_unit_variant_id, CAST(l.cogs AS DOUBLE) AS cogs
FROM live_lines l
WHERE l.order_id IN (SELECT id FROM live_orders)
  AND coalesce(l.quantity_received, l.order_quantity, 0) = 0 AND l.cogs > 0
