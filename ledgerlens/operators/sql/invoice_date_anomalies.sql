WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
f AS (
  SELECT invoice_paid_at IS NOT NULL AND invoice_issue_date IS NULL AS paid_not_issued,
         coalesce(CAST(invoice_paid_at AS DATE) < invoice_issue_date, false) AS paid_before_issue,
         invoice_issue_date IS NOT NULL AND invoice_due_date IS NULL AS issued_without_due,
         coalesce(invoice_due_date < invoice_issue_date, false) AS due_before_issue,
         coalesce(lower(trim(payment_status)) = 'paid', false) AND invoice_paid_at IS NULL AS status_paid_no_time,
         invoice_paid_at IS NOT NULL AND NOT coalesce(lower(trim(payment_status)) = 'paid', false) AS time_without_paid_status
  FROM live_orders
)
SELECT 'paid_not_issued' AS anomaly, count(*) FILTER (WHERE paid_not_issued) AS orders FROM f
UNION ALL SELECT 'paid_before_issue', count(*) FILTER (WHERE paid_before_issue) FROM f
UNION ALL SELECT 'issued_without_due', count(*) FILTER (WHERE issued_without_due) FROM f
UNION ALL SELECT 'due_before_issue', count(*) FILTER (WHERE due_before_issue) FROM f
UNION ALL SELECT 'status_paid_no_time', count(*) FILTER (WHERE status_paid_no_time) FROM f
UNION ALL SELECT 'time_without_paid_status', count(*) FILTER (WHERE time_without_paid_status) FROM f
