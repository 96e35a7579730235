WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
f AS (SELECT cancelled_at IS NOT NULL AS ts, coalesce(status ILIKE '%cancel%', false) AS st FROM live_orders),
kinds AS (SELECT * FROM (VALUES ('both'), ('timestamp_only'), ('status_only'), ('neither')) k(signal)),
c AS (
  SELECT CASE WHEN ts AND st THEN 'both' WHEN ts THEN 'timestamp_only' WHEN st THEN 'status_only' ELSE 'neither' END AS signal,
         count(*) AS n
  FROM f GROUP BY 1
),
t AS (SELECT count(*) AS d FROM live_orders)
SELECT kinds.signal, coalesce(c.n, 0) AS orders,
       CASE WHEN t.d = 0 THEN NULL ELSE CAST((2 * coalesce(c.n, 0) * 10000 + t.d) // (2 * t.d) AS DOUBLE) / 10000 END AS share
FROM kinds LEFT JOIN c USING (signal) CROSS JOIN t
