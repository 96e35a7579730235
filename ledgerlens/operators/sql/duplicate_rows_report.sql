SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS distinct_rows,
       (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS extra_copies,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM order_headers) GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_line_items' AS table_name, (SELECT count(*) FROM order_line_items) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line_items)) AS distinct_rows,
       (SELECT count(*) FROM order_line_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line_items)) AS extra_copies,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM order_line_items) GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM companies)) AS distinct_rows,
       (SELECT count(*) FROM companies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM companies)) AS extra_copies,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM companies) GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS extra_copies,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM products) GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'routes' AS table_name, (SELECT count(*) FROM routes) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) AS distinct_rows,
       (SELECT count(*) FROM routes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) AS extra_copies,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM routes) GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'route_orders' AS table_name, (SELECT count(*) FROM route_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM route_orders)) AS distinct_rows,
       (SELECT count(*) FROM route_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM route_orders)) AS extra_copies,
       (SELECT count(*) FROM (SELECT route_id FROM (SELECT DISTINCT * FROM route_orders) GROUP BY route_id HAVING count(*) > 1)) AS repeated_keys
