WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
b AS (
  SELECT coalesce(quantity_received, 0) AS r, coalesce(selling_price, 0) AS p, coalesce(cogs, 0) AS c
  FROM live_lines WHERE order_id IN (SELECT id FROM live_orders)
)
SELECT count(*) AS lines, CAST(sum(r * p) AS DOUBLE) AS revenue, CAST(sum(r * p - c) AS DOUBLE) AS margin_line_cost,
       CAST(sum(r * (p - c)) AS DOUBLE) AS margin_unit_cost
FROM b
