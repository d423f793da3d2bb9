-- Lines, nulls and distinct values of every dimension at four stages.
WITH routes AS (
    SELECT product_id, route_id FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
),
names AS (
    SELECT location_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY load_seq) AS rn FROM locations
    ) WHERE rn = 1
),
lines AS (
    SELECT r.*, t.name AS to_location_name, f.name AS from_location_name, p.route_id,
           EXISTS (SELECT 1 FROM fraud_ips b WHERE b.ip_address = r.ip_address) AS blocked
    FROM raw_order_lines r LEFT JOIN routes p ON r.product_id = p.product_id
    LEFT JOIN names t ON r.to_location = t.location_id LEFT JOIN names f ON r.from_location = f.location_id
)
SELECT 'raw' AS stage, 'product_id' AS dimension, count(*) AS line_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'order_id' AS dimension, count(*) AS line_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'order_qty' AS dimension, count(*) AS line_count, count(*) - count(order_qty) AS null_count, count(DISTINCT order_qty) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'from_location' AS dimension, count(*) AS line_count, count(*) - count(from_location) AS null_count, count(DISTINCT from_location) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'to_location' AS dimension, count(*) AS line_count, count(*) - count(to_location) AS null_count, count(DISTINCT to_location) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'unit_of_measures' AS dimension, count(*) AS line_count, count(*) - count(unit_of_measures) AS null_count, count(DISTINCT unit_of_measures) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'uom_type' AS dimension, count(*) AS line_count, count(*) - count(uom_type) AS null_count, count(DISTINCT uom_type) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'product_price' AS dimension, count(*) AS line_count, count(*) - count(product_price) AS null_count, count(DISTINCT product_price) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'raw' AS stage, 'ip_address' AS dimension, count(*) AS line_count, count(*) - count(ip_address) AS null_count, count(DISTINCT ip_address) AS distinct_count FROM lines WHERE true
UNION ALL SELECT 'valid' AS stage, 'product_id' AS dimension, count(*) AS line_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'order_id' AS dimension, count(*) AS line_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'order_qty' AS dimension, count(*) AS line_count, count(*) - count(order_qty) AS null_count, count(DISTINCT order_qty) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'from_location' AS dimension, count(*) AS line_count, count(*) - count(from_location) AS null_count, count(DISTINCT from_location) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'to_location' AS dimension, count(*) AS line_count, count(*) - count(to_location) AS null_count, count(DISTINCT to_location) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'unit_of_measures' AS dimension, count(*) AS line_count, count(*) - count(unit_of_measures) AS null_count, count(DISTINCT unit_of_measures) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'uom_type' AS dimension, count(*) AS line_count, count(*) - count(uom_type) AS null_count, count(DISTINCT uom_type) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'product_price' AS dimension, count(*) AS line_count, count(*) - count(product_price) AS null_count, count(DISTINCT product_price) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'valid' AS stage, 'ip_address' AS dimension, count(*) AS line_count, count(*) - count(ip_address) AS null_count, count(DISTINCT ip_address) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'product_id' AS dimension, count(*) AS line_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'order_id' AS dimension, count(*) AS line_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'order_qty' AS dimension, count(*) AS line_count, count(*) - count(order_qty) AS null_count, count(DISTINCT order_qty) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'from_location' AS dimension, count(*) AS line_count, count(*) - count(from_location) AS null_count, count(DISTINCT from_location) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'to_location' AS dimension, count(*) AS line_count, count(*) - count(to_location) AS null_count, count(DISTINCT to_location) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'unit_of_measures' AS dimension, count(*) AS line_count, count(*) - count(unit_of_measures) AS null_count, count(DISTINCT unit_of_measures) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'uom_type' AS dimension, count(*) AS line_count, count(*) - count(uom_type) AS null_count, count(DISTINCT uom_type) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'product_price' AS dimension, count(*) AS line_count, count(*) - count(product_price) AS null_count, count(DISTINCT product_price) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'ip_address' AS dimension, count(*) AS line_count, count(*) - count(ip_address) AS null_count, count(DISTINCT ip_address) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'to_location_name' AS dimension, count(*) AS line_count, count(*) - count(to_location_name) AS null_count, count(DISTINCT to_location_name) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'enriched' AS stage, 'from_location_name' AS dimension, count(*) AS line_count, count(*) - count(from_location_name) AS null_count, count(DISTINCT from_location_name) AS distinct_count FROM lines WHERE NOT blocked
UNION ALL SELECT 'internal' AS stage, 'product_id' AS dimension, count(*) AS line_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'order_id' AS dimension, count(*) AS line_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'order_qty' AS dimension, count(*) AS line_count, count(*) - count(order_qty) AS null_count, count(DISTINCT order_qty) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'from_location' AS dimension, count(*) AS line_count, count(*) - count(from_location) AS null_count, count(DISTINCT from_location) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'to_location' AS dimension, count(*) AS line_count, count(*) - count(to_location) AS null_count, count(DISTINCT to_location) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'unit_of_measures' AS dimension, count(*) AS line_count, count(*) - count(unit_of_measures) AS null_count, count(DISTINCT unit_of_measures) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'uom_type' AS dimension, count(*) AS line_count, count(*) - count(uom_type) AS null_count, count(DISTINCT uom_type) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'product_price' AS dimension, count(*) AS line_count, count(*) - count(product_price) AS null_count, count(DISTINCT product_price) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'ip_address' AS dimension, count(*) AS line_count, count(*) - count(ip_address) AS null_count, count(DISTINCT ip_address) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'to_location_name' AS dimension, count(*) AS line_count, count(*) - count(to_location_name) AS null_count, count(DISTINCT to_location_name) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
UNION ALL SELECT 'internal' AS stage, 'from_location_name' AS dimension, count(*) AS line_count, count(*) - count(from_location_name) AS null_count, count(DISTINCT from_location_name) AS distinct_count FROM lines WHERE NOT blocked AND route_id = 1
