WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
m AS (SELECT sum(total_amount) AS s, count(total_amount) AS n FROM live_orders)
SELECT id, order_date, CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(total_amount * n AS DOUBLE) / CAST(s AS DOUBLE) AS ratio_to_mean
FROM live_orders CROSS JOIN m
WHERE n > 0 AND total_amount * n > 5 * s
