WITH arrival AS (
    SELECT order_id, max(promised_date) AS promised, max(delivered_at) AS arrived
    FROM order_deliveries GROUP BY order_id
), slotted AS (
    SELECT DISTINCT id, on_time_delivery, regexp_replace(delivery_slot, '[\s\x{00A0}]', '', 'g') AS slot
    FROM order_headers WHERE deleted_at IS NULL AND cancelled_at IS NULL
), delayed AS (
    SELECT dayofweek(promised)::INT AS dow, slot, on_time_delivery,
           epoch_us(arrived - (promised + (slot[7:] || ':00')::INTERVAL)) / 3600e6 AS delay
    FROM slotted JOIN arrival ON order_id = id
    WHERE promised IS NOT NULL AND arrived IS NOT NULL
      AND regexp_full_match(slot, '([01]\d|2[0-3]):[0-5]\d-([01]\d|2[0-3]):[0-5]\d')
)
SELECT dow, slot AS delivery_slot, count(*) AS orders, count(*) FILTER (delay > 0) AS late_orders,
       round(count(*) FILTER (delay > 0)::DECIMAL(18, 0) / count(*), 4)::DOUBLE AS late_rate,
       quantile_cont(delay, 0.5) AS p50_delay, quantile_cont(delay, 0.9) AS p90_delay,
       count(*) FILTER (on_time_delivery = (delay > 0)) AS flag_conflicts
FROM delayed GROUP BY dow, slot ORDER BY dow, slot
