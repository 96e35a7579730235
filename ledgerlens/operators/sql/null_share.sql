WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL),
c AS (
  SELECT 'order_headers' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'company_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE company_id IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_date IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'total_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_amount IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'cancelled_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cancelled_at IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'on_time_delivery' AS column_name, count(*) AS rows, count(*) FILTER (WHERE on_time_delivery IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'delivery_slot' AS column_name, count(*) AS rows, count(*) FILTER (WHERE delivery_slot IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'invoice_issue_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE invoice_issue_date IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'invoice_due_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE invoice_due_date IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'invoice_paid_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE invoice_paid_at IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'payment_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_status IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'coupon_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE coupon_id IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'coupon_discount_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE coupon_discount_amount IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'order_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_number IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_headers' AS table_name, 'deleted_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE deleted_at IS NULL) AS nulls FROM live_orders
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'product_unit_variant_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_unit_variant_id IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'order_quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_quantity IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'quantity_received' AS column_name, count(*) AS rows, count(*) FILTER (WHERE quantity_received IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'selling_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE selling_price IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'cogs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cogs IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'kgs_rescued' AS column_name, count(*) AS rows, count(*) FILTER (WHERE kgs_rescued IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'co2_tonnes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE co2_tonnes IS NULL) AS nulls FROM live_lines
  UNION ALL
  SELECT 'order_line_items' AS table_name, 'deleted_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE deleted_at IS NULL) AS nulls FROM live_lines
)
SELECT table_name, column_name, rows, nulls AS null_count,
       CASE WHEN rows = 0 THEN NULL ELSE CAST((2 * nulls * 10000 + rows) // (2 * rows) AS DOUBLE) / 10000 END AS null_share
FROM c
