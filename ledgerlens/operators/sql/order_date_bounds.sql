WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL)
SELECT count(*) AS orders, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT CAST(order_date AS DATE)) AS order_days
FROM live_orders
