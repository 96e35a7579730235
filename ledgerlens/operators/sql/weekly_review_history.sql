WITH review AS (
    SELECT unnest(range(DATE '2024-10-29', DATE '2025-10-22', INTERVAL 7 DAY))::DATE AS as_of
), live AS (
    SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL
), line AS (
    SELECT order_id, sum(coalesce(order_quantity, 0)) AS ordered, sum(coalesce(quantity_received, 0)) AS received
    FROM (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL) GROUP BY order_id
), service AS (
    SELECT as_of, count(*) AS orders, count(on_time_delivery) AS flags, count(*) FILTER (on_time_delivery) AS on_time,
           count(*) FILTER (cancelled_at IS NOT NULL OR status ILIKE '%cancel%') AS cancelled,
           sum(ordered) AS ordered, sum(received) AS received
    FROM review JOIN live ON order_date BETWEEN as_of - INTERVAL 90 DAY AND as_of LEFT JOIN line ON order_id = id
    GROUP BY as_of
), debt AS (
    SELECT as_of, sum(total_amount) AS overdue
    FROM review JOIN live ON invoice_issue_date <= as_of AND invoice_due_date < as_of
    WHERE invoice_paid_at IS NULL OR invoice_paid_at::DATE >= as_of GROUP BY as_of
), payment AS (
    SELECT as_of, quantile_cont(invoice_paid_at::DATE - invoice_issue_date, 0.5) AS median_days
    FROM review JOIN live ON order_date BETWEEN as_of - INTERVAL 365 DAY AND as_of AND invoice_paid_at::DATE < as_of
    WHERE invoice_issue_date IS NOT NULL GROUP BY as_of
)
SELECT as_of, coalesce(orders, 0) AS orders,
       round(cancelled::DECIMAL(18, 0) / nullif(orders, 0), 4)::DOUBLE AS cancel_rate,
       round(on_time::DECIMAL(18, 0) / nullif(flags, 0), 4)::DOUBLE AS on_time_rate,
       round(received::DOUBLE / nullif(ordered, 0)::DOUBLE, 4) AS fill_rate,
       coalesce(overdue, 0)::DOUBLE AS overdue_amount, median_days::DOUBLE AS median_days_to_pay
FROM review LEFT JOIN service USING (as_of) LEFT JOIN debt USING (as_of) LEFT JOIN payment USING (as_of)
ORDER BY as_of DESC
