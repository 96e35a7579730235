WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL)
SELECT payment_status, invoice_paid_at IS NOT NULL AS has_paid_at, count(*) AS orders
FROM live_orders GROUP BY 1, 2
