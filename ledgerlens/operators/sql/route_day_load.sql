WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
routed AS (
  SELECT ro.route_id, r.driver_id, o.id, CAST(o.order_date AS DATE) AS order_day,
         o.cancelled_at, o.on_time_delivery
  FROM (SELECT DISTINCT route_id, order_number FROM route_orders) ro
  JOIN routes r ON ro.route_id = r.id
  JOIN live_orders o ON o.order_number = ro.order_number
),
per_order AS (
  SELECT order_id, sum(coalesce(order_quantity, 0)) AS q, sum(coalesce(quantity_received, 0)) AS r
  FROM live_lines GROUP BY 1
),
g AS (
  SELECT x.route_id, x.driver_id, x.order_day, count(*) AS orders,
         count(*) FILTER (WHERE x.cancelled_at IS NULL AND x.on_time_delivery IS NOT NULL) AS rated,
         count(*) FILTER (WHERE x.cancelled_at IS NULL AND NOT x.on_time_delivery) AS late,
         CAST(sum(p.q) * 1000 AS HUGEINT) AS qi, CAST(sum(p.r) * 1000 AS HUGEINT) AS ri
  FROM routed x LEFT JOIN per_order p ON p.order_id = x.id
  GROUP BY 1, 2, 3
)
SELECT route_id, driver_id, order_day, orders, rated AS rated_orders, late AS late_orders,
       CASE WHEN rated = 0 THEN NULL ELSE CAST((2 * late * 10000 + rated) // (2 * rated) AS DOUBLE) / 10000 END AS late_rate,
       CAST(coalesce(qi, 0) AS DOUBLE) / 1000 AS ordered_qty,
       CAST(coalesce(ri, 0) AS DOUBLE) / 1000 AS received_qty,
       CASE WHEN qi IS NULL OR qi = 0 THEN NULL ELSE CAST((2 * ri * 10000 + qi) // (2 * qi) AS DOUBLE) / 10000 END AS fill_rate
FROM g
