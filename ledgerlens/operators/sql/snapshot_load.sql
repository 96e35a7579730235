SELECT 'order_headers' AS table_name,
       (SELECT count(*) FROM order_headers) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers WHERE id IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers) WHERE deleted_at IS NOT NULL) AS soft_deleted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers WHERE id IS NULL)) AS quarantined
UNION ALL
SELECT 'order_line_items' AS table_name,
       (SELECT count(*) FROM order_line_items) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line_items WHERE id IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM order_line_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line_items)) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line_items) WHERE deleted_at IS NOT NULL) AS soft_deleted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line_items WHERE id IS NULL)) AS quarantined
UNION ALL
SELECT 'companies' AS table_name,
       (SELECT count(*) FROM companies) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM companies WHERE id IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM companies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM companies)) AS duplicate_rows,
       CAST(0 AS BIGINT) AS soft_deleted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM companies WHERE id IS NULL)) AS quarantined
UNION ALL
SELECT 'products' AS table_name,
       (SELECT count(*) FROM products) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products WHERE id IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicate_rows,
       CAST(0 AS BIGINT) AS soft_deleted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products WHERE id IS NULL)) AS quarantined
UNION ALL
SELECT 'routes' AS table_name,
       (SELECT count(*) FROM routes) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM routes WHERE id IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM routes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) AS duplicate_rows,
       CAST(0 AS BIGINT) AS soft_deleted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM routes WHERE id IS NULL)) AS quarantined
UNION ALL
SELECT 'route_orders' AS table_name,
       (SELECT count(*) FROM route_orders) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM route_orders WHERE route_id IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM route_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM route_orders)) AS duplicate_rows,
       CAST(0 AS BIGINT) AS soft_deleted,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM route_orders WHERE route_id IS NULL)) AS quarantined
