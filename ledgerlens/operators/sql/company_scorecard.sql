WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
w AS (
  SELECT company_id, count(*) AS orders, sum(total_amount) AS v,
         count(*) FILTER (WHERE cancelled_at IS NOT NULL OR coalesce(status ILIKE '%cancel%', false)) AS c,
         quantile_cont(CAST(invoice_paid_at AS DATE) - invoice_issue_date, 0.5)
           FILTER (WHERE invoice_issue_date IS NOT NULL AND invoice_paid_at IS NOT NULL) AS med
  FROM live_orders WHERE order_date >= TIMESTAMP '2025-04-24 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
  GROUP BY 1
),
od AS (
  SELECT company_id, sum(coalesce(total_amount, 0)) AS a FROM live_orders WHERE invoice_issue_date IS NOT NULL AND invoice_paid_at IS NULL AND invoice_due_date < DATE '2025-10-21' GROUP BY 1
)
SELECT c.id AS company_id, c.invoice_due_days, w.orders, CAST(w.v AS DOUBLE) AS order_value,
       CAST((2 * w.c * 10000 + w.orders) // (2 * w.orders) AS DOUBLE) / 10000 AS cancel_rate,
       CAST(coalesce(od.a, 0) AS DOUBLE) AS overdue_amount,
       CAST(w.med AS DOUBLE) AS median_days_to_pay
FROM companies c JOIN w ON w.company_id = c.id LEFT JOIN od ON od.company_id = c.id
