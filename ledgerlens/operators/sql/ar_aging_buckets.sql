WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
od AS (
  SELECT company_id, coalesce(total_amount, 0) AS a, DATE '2025-10-21' - invoice_due_date AS d
  FROM live_orders WHERE invoice_issue_date IS NOT NULL AND invoice_paid_at IS NULL AND invoice_due_date < DATE '2025-10-21'
)
SELECT company_id, count(*) AS overdue_orders,
       CAST(sum(CASE WHEN d BETWEEN 1 AND 30 THEN a ELSE 0 END) AS DOUBLE) AS d1_30,
       CAST(sum(CASE WHEN d BETWEEN 31 AND 60 THEN a ELSE 0 END) AS DOUBLE) AS d31_60,
       CAST(sum(CASE WHEN d BETWEEN 61 AND 90 THEN a ELSE 0 END) AS DOUBLE) AS d61_90,
       CAST(sum(CASE WHEN d >= 91 THEN a ELSE 0 END) AS DOUBLE) AS d91_plus,
       CAST(sum(a) AS DOUBLE) AS overdue_amount
FROM od GROUP BY 1
