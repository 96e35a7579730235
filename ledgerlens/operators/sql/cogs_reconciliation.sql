WITH cost AS (
    SELECT DISTINCT line_id, buying_price AS price FROM line_purchase_costs WHERE buying_price IS NOT NULL
), booked AS (
    SELECT DISTINCT l.id, l.cogs, price, price * order_quantity AS ordered, price * quantity_received AS received
    FROM order_line_items l JOIN cost ON line_id = l.id
    WHERE l.deleted_at IS NULL AND l.cogs IS NOT NULL
      AND l.order_id IN (SELECT id FROM order_headers WHERE deleted_at IS NULL)
)
SELECT coalesce(abs(cogs - ordered) <= abs(ordered) / 100, false) AS fits_ordered,
       coalesce(abs(cogs - received) <= abs(received) / 100, false) AS fits_received,
       abs(cogs - price) <= abs(price) / 100 AS fits_unit,
       count(*) AS lines, sum(cogs)::DOUBLE AS cogs, coalesce(sum(cogs - ordered), 0)::DOUBLE AS cost_gap
FROM booked GROUP BY ALL ORDER BY lines DESC, fits_ordered, fits_received, fits_unit
