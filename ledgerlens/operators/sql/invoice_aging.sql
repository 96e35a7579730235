WITH live AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
s AS (
  SELECT CASE WHEN invoice_issue_date IS NULL THEN 'NOT_ISSUED'
              WHEN invoice_paid_at IS NOT NULL THEN 'PAID'
              WHEN invoice_due_date < DATE '2025-10-21' THEN 'OVERDUE'
              ELSE 'ISSUED_NOT_DUE' END AS invoice_state,
         total_amount
  FROM live
  WHERE order_date >= TIMESTAMP '2025-04-24 00:00:00' AND order_date <= TIMESTAMP '2025-10-21 00:00:00'
)
SELECT invoice_state, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS total_amount
FROM s GROUP BY 1
ORDER BY total_amount DESC NULLS FIRST
