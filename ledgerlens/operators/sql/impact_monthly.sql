WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL)
SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month,
       CAST(sum(coalesce(l.kgs_rescued, 0)) AS DOUBLE) AS kgs_rescued,
       CAST(sum(coalesce(l.co2_tonnes, 0)) AS DOUBLE) AS co2_tonnes
FROM live_lines l JOIN live_orders o ON l.order_id = o.id
WHERE o.order_date >= TIMESTAMP '2024-10-21 00:00:00'
GROUP BY 1
ORDER BY 1 DESC
