WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
od AS (
  SELECT id, company_id, invoice_due_date, total_amount,
         CAST(DATE '2025-10-21' - invoice_due_date AS INTEGER) AS days_overdue
  FROM live_orders WHERE invoice_issue_date IS NOT NULL AND invoice_paid_at IS NULL AND invoice_due_date < DATE '2025-10-21'
)
SELECT id, company_id, invoice_due_date, CAST(total_amount AS DOUBLE) AS total_amount, days_overdue,
       CASE WHEN days_overdue >= 30 THEN 'CREDIT_HOLD'
            WHEN days_overdue >= 21 THEN 'REMINDER_3'
            WHEN days_overdue >= 14 THEN 'REMINDER_2'
            WHEN days_overdue >= 7 THEN 'REMINDER_1'
            ELSE 'NONE' END AS stage
FROM od
