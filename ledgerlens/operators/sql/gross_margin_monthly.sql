WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
g AS (
  SELECT CAST(date_trunc('month', CAST(o.order_date AS DATE)) AS DATE) AS month,
         sum(coalesce(l.quantity_received, 0) * coalesce(l.selling_price, 0)) AS revenue,
         sum(coalesce(l.cogs, 0)) AS cogs
  FROM live_lines l JOIN live_orders o ON l.order_id = o.id GROUP BY 1
),
h AS (SELECT *, CAST((revenue - cogs) * 100000 AS HUGEINT) AS mi, CAST(revenue * 100000 AS HUGEINT) AS ri FROM g)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(cogs AS DOUBLE) AS cogs, CAST(revenue - cogs AS DOUBLE) AS gross_margin,
       CASE WHEN ri = 0 THEN NULL
            ELSE CAST(sign(mi) * sign(ri) * ((2 * abs(mi) * 10000 + abs(ri)) // (2 * abs(ri))) AS DOUBLE) / 10000 END AS margin_share
FROM h ORDER BY 1 DESC
