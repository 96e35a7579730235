WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
d AS (
  SELECT c.invoice_due_days, CAST(CAST(o.invoice_paid_at AS DATE) - o.invoice_issue_date AS BIGINT) AS days
  FROM live_orders o JOIN companies c ON o.company_id = c.id
  WHERE o.order_date >= TIMESTAMP '2024-10-21 00:00:00' AND o.order_date <= TIMESTAMP '2025-10-21 00:00:00'
    AND o.invoice_issue_date IS NOT NULL AND o.invoice_paid_at IS NOT NULL
)
SELECT invoice_due_days, count(*) AS paid_orders,
       CAST(sign(sum(days)) * ((2 * abs(sum(days)) * 100 + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_days_to_pay,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS p50_days,
       CAST(quantile_cont(days, 0.9) AS DOUBLE) AS p90_days
FROM d GROUP BY 1
