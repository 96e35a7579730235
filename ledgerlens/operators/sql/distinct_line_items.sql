SELECT DISTINCT * FROM order_line_items
