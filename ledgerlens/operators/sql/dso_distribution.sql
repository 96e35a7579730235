WITH live AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
d AS (
  SELECT CAST(CAST(invoice_paid_at AS DATE) - invoice_issue_date AS BIGINT) AS days
  FROM live
  WHERE order_date >= TIMESTAMP '2024-10-21 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
    AND invoice_issue_date IS NOT NULL AND invoice_paid_at IS NOT NULL
)
SELECT count(*) AS paid_orders,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(sign(sum(days)) * ((2 * abs(sum(days)) * 100 + count(*)) // (2 * count(*))) AS DOUBLE) / 100 END AS avg_days_to_pay,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS p50_days,
       CAST(quantile_cont(days, 0.75) AS DOUBLE) AS p75_days,
       CAST(quantile_cont(days, 0.9) AS DOUBLE) AS p90_days
FROM d
