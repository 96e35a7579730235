WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
b AS (
  SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month, l.product_unit_variant_id AS product_id,
         coalesce(l.order_quantity, 0) AS q, coalesce(l.quantity_received, 0) AS r,
         coalesce(l.selling_price, 0) AS price, coalesce(l.cogs, 0) AS cogs
  FROM live_lines l JOIN live_orders o ON l.order_id = o.id JOIN products p ON l.product_unit_variant_id = p.id
  WHERE o.order_date >= TIMESTAMP '2025-04-24 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
),
g AS (
  SELECT month, product_id, count(*) AS lines, sum(r * price) AS revenue, sum(cogs) AS cogs,
         CAST(sum(q) * 1000 AS HUGEINT) AS qi, CAST(sum(r) * 1000 AS HUGEINT) AS ri
  FROM b GROUP BY 1, 2
)
SELECT month, product_id, lines, CAST(revenue AS DOUBLE) AS revenue, CAST(revenue - cogs AS DOUBLE) AS gross_margin,
       CASE WHEN qi = 0 THEN NULL ELSE CAST((2 * ri * 10000 + qi) // (2 * qi) AS DOUBLE) / 10000 END AS fill_rate
FROM g
