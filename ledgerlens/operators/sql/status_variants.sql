WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL)
SELECT status, count(*) AS orders, coalesce(status ILIKE '%cancel%', false) AS reads_cancelled
FROM live_orders GROUP BY 1
