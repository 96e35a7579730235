-- Balances of every customer at the end of each month, each summed from all entries up to then.
WITH invoices AS (
    SELECT DISTINCT o.id, company_id, coalesce(total_amount, 0) AS amount, invoice_issue_date AS issued, invoice_paid_at::DATE AS paid
    FROM order_headers AS o
    JOIN companies AS c ON c.id = company_id
    WHERE deleted_at IS NULL AND invoice_issue_date IS NOT NULL
), entries AS (
    SELECT company_id, issued AS day, amount AS invoiced, 0 AS paid FROM invoices
    UNION ALL
    SELECT company_id, paid, 0, amount FROM invoices WHERE paid IS NOT NULL
), counted AS (
    SELECT *, date_trunc('month', day)::DATE AS month FROM entries WHERE day <= DATE '2025-10-21'
), firsts AS (
    SELECT company_id, min(month) AS first_month FROM counted GROUP BY ALL
), months AS (
    SELECT company_id, m::DATE AS month
    FROM firsts, range(DATE '2020-01-01', DATE '2025-10-02', INTERVAL 1 MONTH) AS t(m)
    WHERE m >= first_month
), sums AS (
    SELECT m.company_id, m.month,
           coalesce(sum(invoiced - paid) FILTER (c.month < m.month), 0) AS opening,
           coalesce(sum(invoiced) FILTER (c.month = m.month), 0) AS invoiced,
           coalesce(sum(paid) FILTER (c.month = m.month), 0) AS paid
    FROM months AS m
    JOIN counted AS c ON c.company_id = m.company_id AND c.month <= m.month
    GROUP BY ALL
)
SELECT company_id, month, opening AS opening_balance, invoiced, paid, opening + invoiced - paid AS closing_balance,
       CASE WHEN month = DATE '2025-10-01' THEN qb_balance - (opening + invoiced - paid) END AS accounting_gap
FROM sums
JOIN companies ON id = company_id
