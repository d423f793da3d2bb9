-- Every raw line with its location names and fate.
WITH routes AS (
    SELECT product_id, route_id FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
), names AS (
    SELECT location_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY load_seq) AS rn FROM locations
    ) WHERE rn = 1
),
marked AS (
    SELECT r.*, EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address) AS blocked
    FROM raw_order_lines r
)
SELECT m.order_id, m.time, m.ip_address, m.product_id, m.order_qty, m.from_location, m.to_location,
       m.unit_of_measures, m.uom_type, m.product_price, m.arrived_at, m.customer_note,
       CASE WHEN NOT m.blocked THEN t.name END AS to_location_name,
       CASE WHEN NOT m.blocked THEN f.name END AS from_location_name,
       CASE WHEN m.blocked THEN 'blocked' WHEN p.route_id = 1 THEN 'internal' ELSE 'external' END AS fate
FROM marked m LEFT JOIN names t ON m.to_location = t.location_id LEFT JOIN names f ON m.from_location = f.location_id
LEFT JOIN routes p ON m.product_id = p.product_id
