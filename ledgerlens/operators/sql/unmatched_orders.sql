WITH live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL)
SELECT order_id, count(*) AS lines
FROM live_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.id = l.order_id)
GROUP BY 1
