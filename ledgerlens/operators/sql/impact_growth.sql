WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
m AS (
  SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month,
         sum(coalesce(l.kgs_rescued, 0)) AS kg, sum(coalesce(l.co2_tonnes, 0)) AS co2
  FROM live_lines l JOIN live_orders o ON l.order_id = o.id
  WHERE o.order_date >= TIMESTAMP '2024-10-21 00:00:00'
  GROUP BY 1
)
SELECT m.month, CAST(m.kg AS DOUBLE) AS kgs_rescued, CAST(m.co2 AS DOUBLE) AS co2_tonnes,
       CAST(m.kg - p.kg AS DOUBLE) AS kgs_change, CAST(m.co2 - p.co2 AS DOUBLE) AS co2_change
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
ORDER BY m.month DESC
