WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
j AS (
  SELECT CAST(date_trunc('week', CAST(o.order_date AS DATE)) AS DATE) AS week_start,
         coalesce(l.order_quantity, 0) AS q,
         coalesce(l.quantity_received, 0) AS r
  FROM live_lines l JOIN live_orders o ON l.order_id = o.id
  WHERE o.order_date >= TIMESTAMP '2025-07-23 00:00:00' AND o.order_date <= TIMESTAMP '2025-10-21 00:00:00'
),
g AS (
  SELECT week_start, sum(q) AS q, sum(r) AS r,
         CAST(sum(q) * 1000 AS HUGEINT) AS qi, CAST(sum(r) * 1000 AS HUGEINT) AS ri
  FROM j GROUP BY 1
)
SELECT week_start,
       CAST(q AS DOUBLE) AS ordered_qty,
       CAST(r AS DOUBLE) AS received_qty,
       CASE WHEN qi = 0 THEN NULL
            ELSE CAST((2 * ri * 10000 + qi) // (2 * qi) AS DOUBLE) / 10000 END AS fill_rate
FROM g
ORDER BY week_start DESC
