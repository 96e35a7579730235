WITH live AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
w AS (
  SELECT * FROM live
  WHERE order_date >= TIMESTAMP '2025-07-23 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
),
g AS (
  SELECT CAST(order_date AS DATE) AS order_day,
         count(*) AS orders,
         sum(total_amount) AS total,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS cents,
         count(total_amount) AS amounts,
         count(*) FILTER (WHERE cancelled_at IS NOT NULL OR coalesce(status ILIKE '%cancel%', false)) AS cancelled,
         count(*) FILTER (WHERE on_time_delivery) AS on_time,
         count(on_time_delivery) AS flags
  FROM w GROUP BY 1
)
SELECT order_day,
       orders,
       CAST(total AS DOUBLE) AS total_amount,
       CASE WHEN amounts = 0 THEN NULL
            ELSE CAST(sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)) AS DOUBLE) / 100 END AS avg_order_value,
       CAST((2 * cancelled * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS cancel_rate,
       CASE WHEN flags = 0 THEN NULL
            ELSE CAST((2 * on_time * 10000 + flags) // (2 * flags) AS DOUBLE) / 10000 END AS on_time_rate
FROM g
ORDER BY order_day DESC
