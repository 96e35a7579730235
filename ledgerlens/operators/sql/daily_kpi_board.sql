WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
w AS (
  SELECT * FROM live_orders
  WHERE order_date >= TIMESTAMP '2025-07-23 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
),
o AS (
  SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders,
         count(*) FILTER (WHERE cancelled_at IS NOT NULL OR coalesce(status ILIKE '%cancel%', false)) AS c,
         count(*) FILTER (WHERE on_time_delivery) AS t, count(on_time_delivery) AS f
  FROM w GROUP BY 1
),
l AS (
  SELECT CAST(w.order_date AS DATE) AS order_day,
         CAST(sum(coalesce(l.order_quantity, 0)) * 1000 AS HUGEINT) AS q,
         CAST(sum(coalesce(l.quantity_received, 0)) * 1000 AS HUGEINT) AS r,
         sum(coalesce(l.kgs_rescued, 0)) AS kg
  FROM live_lines l JOIN w ON l.order_id = w.id GROUP BY 1
)
SELECT o.order_day, o.orders,
       CAST((2 * o.c * 10000 + o.orders) // (2 * o.orders) AS DOUBLE) / 10000 AS cancel_rate,
       CASE WHEN o.f = 0 THEN NULL ELSE CAST((2 * o.t * 10000 + o.f) // (2 * o.f) AS DOUBLE) / 10000 END AS on_time_rate,
       CASE WHEN l.q IS NULL OR l.q = 0 THEN NULL ELSE CAST((2 * l.r * 10000 + l.q) // (2 * l.q) AS DOUBLE) / 10000 END AS fill_rate,
       CAST(coalesce(l.kg, 0) AS DOUBLE) AS kgs_rescued
FROM o LEFT JOIN l ON o.order_day = l.order_day
ORDER BY 1 DESC
