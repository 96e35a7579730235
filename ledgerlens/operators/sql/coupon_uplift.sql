WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
w AS (
  SELECT total_amount, coupon_id IS NOT NULL OR coalesce(coupon_discount_amount > 0, false) AS c
  FROM live_orders WHERE order_date >= TIMESTAMP '2025-04-24 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
),
g AS (
  SELECT count(*) AS orders, count(*) FILTER (WHERE c) AS coupon_orders,
         CAST(sum(total_amount) FILTER (WHERE c) * 100 AS HUGEINT) AS sc,
         count(total_amount) FILTER (WHERE c) AS nc,
         CAST(sum(total_amount) FILTER (WHERE NOT c) * 100 AS HUGEINT) AS so,
         count(total_amount) FILTER (WHERE NOT c) AS no
  FROM w
),
h AS (SELECT *, sc * no - so * nc AS gn, nc * so AS gd FROM g)
SELECT orders, coupon_orders,
       CASE WHEN orders = 0 THEN NULL
            ELSE CAST((2 * coupon_orders * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 END AS coupon_share,
       CASE WHEN nc = 0 THEN NULL ELSE CAST(sc AS DOUBLE) / 100 / nc END AS avg_coupon,
       CASE WHEN no = 0 THEN NULL ELSE CAST(so AS DOUBLE) / 100 / no END AS avg_other,
       CASE WHEN nc = 0 OR no = 0 OR gd = 0 THEN NULL
            ELSE CAST(sign(gn) * sign(gd) * ((2 * abs(gn) * 10000 + abs(gd)) // (2 * abs(gd))) AS DOUBLE) / 10000 END AS value_gap
FROM h
