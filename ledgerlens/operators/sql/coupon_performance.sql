WITH live AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
g AS (
  SELECT CASE WHEN coupon_id IS NOT NULL OR coalesce(coupon_discount_amount > 0, false)
              THEN 'COUPON' ELSE 'NO_COUPON' END AS bucket,
         count(*) AS orders,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS cents,
         count(total_amount) AS amounts,
         count(*) FILTER (WHERE cancelled_at IS NOT NULL) AS cancelled
  FROM live
  WHERE order_date >= TIMESTAMP '2025-04-24 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
  GROUP BY 1
)
SELECT bucket, orders,
       CASE WHEN amounts = 0 THEN NULL
            ELSE CAST(sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)) AS DOUBLE) / 100 END AS avg_order_value,
       CAST((2 * cancelled * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS cancel_rate
FROM g
