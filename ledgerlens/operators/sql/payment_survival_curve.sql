WITH invoice AS (
    SELECT DISTINCT o.id, invoice_due_days, coalesce(invoice_paid_at::DATE <= DATE '2025-10-21', false) AS is_paid,
           greatest(0, if(is_paid, invoice_paid_at::DATE, DATE '2025-10-21') - invoice_issue_date)::INT AS day
    FROM order_headers o LEFT JOIN companies c ON c.id = company_id
    WHERE deleted_at IS NULL AND invoice_issue_date <= DATE '2025-10-21'
      AND order_date BETWEEN TIMESTAMP '2024-10-21' AND TIMESTAMP '2025-10-21'
), counted AS (
    SELECT invoice_due_days, day, count(*) FILTER (is_paid) AS paid,
           sum(count(*)) OVER (PARTITION BY invoice_due_days ORDER BY day DESC)::BIGINT AS at_risk
    FROM invoice GROUP BY invoice_due_days, day
)
SELECT invoice_due_days, day, at_risk, paid,
       product(1 - paid::DOUBLE / at_risk) OVER (PARTITION BY invoice_due_days ORDER BY day) AS share_unpaid
FROM counted WHERE paid > 0 ORDER BY invoice_due_days NULLS FIRST, day
