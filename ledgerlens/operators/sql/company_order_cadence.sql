WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
o AS (SELECT * FROM live_orders WHERE company_id IS NOT NULL),
d AS (SELECT DISTINCT company_id, CAST(order_date AS DATE) AS day FROM o),
gaps AS (
  SELECT company_id, day - lag(day) OVER (PARTITION BY company_id ORDER BY day) AS gap FROM d
),
s AS (SELECT company_id, count(*) AS order_days, quantile_cont(gap, 0.5) AS med FROM gaps GROUP BY 1)
SELECT o.company_id, count(*) AS orders, min(order_date) AS first_order, max(order_date) AS last_order,
       any_value(s.order_days) AS order_days, CAST(any_value(s.med) AS DOUBLE) AS median_gap_days
FROM o JOIN s ON s.company_id = o.company_id
GROUP BY 1
