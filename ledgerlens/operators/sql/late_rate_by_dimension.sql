WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
base AS (
  SELECT CAST(dayofweek(order_date) AS INTEGER) AS dow, delivery_slot, on_time_delivery AS f
  FROM live_orders WHERE cancelled_at IS NULL AND on_time_delivery IS NOT NULL
),
g AS (
  SELECT 'slot' AS grouping, CAST(NULL AS INTEGER) AS dow, delivery_slot, count(*) AS t, count(*) FILTER (WHERE NOT f) AS l
  FROM base GROUP BY delivery_slot
  UNION ALL
  SELECT 'dow', dow, CAST(NULL AS VARCHAR), count(*), count(*) FILTER (WHERE NOT f) FROM base GROUP BY dow
  UNION ALL
  SELECT 'slot_dow', dow, delivery_slot, count(*), count(*) FILTER (WHERE NOT f) FROM base GROUP BY dow, delivery_slot
)
SELECT grouping, dow, delivery_slot, t AS total_orders, l AS late_orders,
       CAST((2 * l * 10000 + t) // (2 * t) AS DOUBLE) / 10000 AS late_rate
FROM g WHERE t >= 30
