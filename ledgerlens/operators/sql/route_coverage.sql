WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
c AS (
  SELECT count(*) AS orders,
         count(*) FILTER (WHERE order_number IN (SELECT order_number FROM route_orders)) AS linked
  FROM live_orders
)
SELECT orders, linked AS linked_orders,
       CASE WHEN orders = 0 THEN NULL ELSE CAST((2 * linked * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 END AS link_share
FROM c
