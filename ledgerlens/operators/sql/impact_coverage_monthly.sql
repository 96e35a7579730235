WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
g AS (
  SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month,
         count(*) AS lines, count(l.kgs_rescued) AS k, count(l.co2_tonnes) AS c
  FROM live_lines l JOIN live_orders o ON l.order_id = o.id GROUP BY 1
)
SELECT month, lines,
       CAST((2 * k * 10000 + lines) // (2 * lines) AS DOUBLE) / 10000 AS kgs_share,
       CAST((2 * c * 10000 + lines) // (2 * lines) AS DOUBLE) / 10000 AS co2_share
FROM g
