WITH live_lines AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL)
SELECT product_unit_variant_id, count(*) AS lines
FROM live_lines l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_unit_variant_id)
GROUP BY 1
