SELECT 'unknown_route' AS kind, count(*) AS links FROM route_orders ro WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.id = ro.route_id)
UNION ALL
SELECT 'unknown_order', count(*) FROM route_orders ro WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_number = ro.order_number)
UNION ALL
SELECT 'repeated_link', (SELECT count(*) FROM route_orders) - (SELECT count(*) FROM (SELECT DISTINCT route_id, order_number FROM route_orders))
UNION ALL
SELECT 'total', count(*) FROM route_orders
