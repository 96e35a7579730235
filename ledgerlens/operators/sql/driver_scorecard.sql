WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
pairs AS (
  SELECT DISTINCT r.driver_id, o.id, o.cancelled_at, o.on_time_delivery
  FROM (SELECT DISTINCT route_id, order_number FROM route_orders) ro
  JOIN routes r ON ro.route_id = r.id
  JOIN live_orders o ON o.order_number = ro.order_number
),
per_order AS (
  SELECT order_id, sum(coalesce(order_quantity, 0)) AS q, sum(coalesce(quantity_received, 0)) AS r
  FROM live_lines GROUP BY 1
),
g AS (
  SELECT p.driver_id, count(*) AS orders,
         count(*) FILTER (WHERE p.cancelled_at IS NULL AND p.on_time_delivery IS NOT NULL) AS rated,
         count(*) FILTER (WHERE p.cancelled_at IS NULL AND NOT p.on_time_delivery) AS late,
         CAST(sum(x.q) * 1000 AS HUGEINT) AS qi, CAST(sum(x.r) * 1000 AS HUGEINT) AS ri
  FROM pairs p LEFT JOIN per_order x ON x.order_id = p.id
  GROUP BY 1
)
SELECT driver_id, orders, rated AS rated_orders,
       CASE WHEN rated = 0 THEN NULL ELSE CAST((2 * late * 10000 + rated) // (2 * rated) AS DOUBLE) / 10000 END AS late_rate,
       CASE WHEN qi IS NULL OR qi = 0 THEN NULL ELSE CAST((2 * ri * 10000 + qi) // (2 * qi) AS DOUBLE) / 10000 END AS fill_rate
FROM g
