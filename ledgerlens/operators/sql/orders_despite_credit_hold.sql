-- Every order beside every invoice of its company, counted if it was in arrears at that moment.
WITH live AS (
    SELECT DISTINCT id, company_id, order_date, total_amount, invoice_issue_date, invoice_due_date, invoice_paid_at
    FROM order_headers
    WHERE deleted_at IS NULL AND company_id IS NOT NULL
)
SELECT placed.id, placed.company_id, placed.order_date, placed.total_amount::DOUBLE AS total_amount,
       count(*) AS arrears_invoices,
       sum(coalesce(owed.total_amount, 0))::DOUBLE AS arrears_amount,
       max(placed.order_date::DATE - owed.invoice_due_date)::INTEGER AS oldest_days
FROM live AS placed
JOIN live AS owed
  ON owed.company_id = placed.company_id
 AND owed.invoice_issue_date <= placed.order_date::DATE
 AND placed.order_date::DATE - owed.invoice_due_date >= 30
 AND (owed.invoice_paid_at IS NULL OR owed.invoice_paid_at > placed.order_date)
GROUP BY ALL
