WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL)
SELECT company_id, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS total_amount
FROM live_orders o
WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.id = o.company_id)
GROUP BY 1
