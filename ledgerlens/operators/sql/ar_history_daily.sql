WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-07-23', DATE '2025-10-22', INTERVAL 1 DAY) t(d))
SELECT days.day,
       count(o.id) AS overdue_orders,
       CAST(coalesce(sum(coalesce(o.total_amount, 0)), 0) AS DOUBLE) AS overdue_amount
FROM days LEFT JOIN live_orders o
  ON o.invoice_issue_date <= days.day AND o.invoice_due_date < days.day
 AND (o.invoice_paid_at IS NULL OR CAST(o.invoice_paid_at AS DATE) >= days.day)
GROUP BY 1 ORDER BY 1
