WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-07-23', DATE '2025-10-22', INTERVAL 1 DAY) t(d)),
o AS (
  SELECT CAST(order_date AS DATE) AS d, cancelled_at IS NOT NULL OR coalesce(status ILIKE '%cancel%', false) AS c,
         on_time_delivery AS f
  FROM live_orders
),
g AS (
  SELECT days.day, count(o.d) AS n, count(*) FILTER (WHERE o.c) AS c,
         count(*) FILTER (WHERE o.f) AS t, count(o.f) AS f
  FROM days LEFT JOIN o ON o.d BETWEEN days.day - 6 AND days.day
  GROUP BY 1
)
SELECT day, n AS orders,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * c * 10000 + n) // (2 * n) AS DOUBLE) / 10000 END AS cancel_rate,
       CASE WHEN f = 0 THEN NULL ELSE CAST((2 * t * 10000 + f) // (2 * f) AS DOUBLE) / 10000 END AS on_time_rate
FROM g ORDER BY day
