-- Valid lines with destination and source location names.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
), names AS (
    SELECT location_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY load_seq) AS rn FROM locations
    ) WHERE rn = 1
)
SELECT v.order_id, v.time, v.ip_address, v.product_id, v.order_qty, v.from_location, v.to_location, v.unit_of_measures, v.uom_type, v.product_price, v.arrived_at, v.customer_note, t.name AS to_location_name, f.name AS from_location_name
FROM valid v LEFT JOIN names t ON v.to_location = t.location_id LEFT JOIN names f ON v.from_location = f.location_id
