WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
per_company AS (
  SELECT company_id, sum(coalesce(total_amount, 0)) AS v
  FROM live_orders
  WHERE invoice_issue_date IS NOT NULL AND invoice_paid_at IS NULL AND invoice_due_date < DATE '2025-10-21' AND company_id IN (SELECT id FROM companies)
  GROUP BY 1
),
top AS (SELECT v FROM per_company ORDER BY v DESC LIMIT 10),
t AS (
  SELECT (SELECT count(*) FROM per_company) AS debtors,
         coalesce((SELECT sum(v) FROM per_company), 0) AS total,
         coalesce((SELECT sum(v) FROM top), 0) AS top_sum
)
SELECT debtors, CAST(total AS DOUBLE) AS total_overdue, CAST(top_sum AS DOUBLE) AS top_overdue,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST((2 * CAST(top_sum * 100 AS HUGEINT) * 10000 + CAST(total * 100 AS HUGEINT))
                      // (2 * CAST(total * 100 AS HUGEINT)) AS DOUBLE) / 10000 END AS top_share
FROM t
