WITH live AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
paid AS (
  SELECT company_id, CAST(CAST(invoice_paid_at AS DATE) - invoice_issue_date AS BIGINT) AS days
  FROM live
  WHERE order_date >= TIMESTAMP '2024-10-21 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
    AND invoice_issue_date IS NOT NULL AND invoice_paid_at IS NOT NULL
),
od AS (
  SELECT company_id, sum(coalesce(total_amount, 0)) AS a FROM live
  WHERE invoice_issue_date IS NOT NULL AND invoice_paid_at IS NULL AND invoice_due_date < DATE '2025-10-21'
  GROUP BY 1
),
p AS (
  SELECT p.company_id, c.invoice_due_days, count(*) AS paid_orders,
         count(*) FILTER (WHERE p.days > c.invoice_due_days) AS late_paid_orders,
         quantile_cont(p.days, 0.5) AS med
  FROM paid p JOIN companies c ON p.company_id = c.id
  WHERE c.invoice_due_days IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.company_id, p.invoice_due_days, p.paid_orders, p.late_paid_orders,
       CAST(p.med AS DOUBLE) AS median_days_to_pay, CAST(coalesce(od.a, 0) AS DOUBLE) AS overdue_amount
FROM p LEFT JOIN od ON od.company_id = p.company_id
WHERE p.med > p.invoice_due_days
ORDER BY overdue_amount DESC, p.company_id
