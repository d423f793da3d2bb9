-- Internal lines with a product per destination, with its name.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
), routes AS (
    SELECT product_id, route_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
), routed AS (
    SELECT v.*, CASE WHEN p.route_id = 1 THEN 'internal' ELSE 'external' END AS route
    FROM valid v LEFT JOIN routes p ON v.product_id = p.product_id
), names AS (
    SELECT location_id, name FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY load_seq) AS rn FROM locations
    ) WHERE rn = 1
),
counts AS (SELECT to_location, count(product_id) AS total_product FROM routed WHERE route = 'internal' GROUP BY to_location)
SELECT c.to_location, n.name AS to_location_name, c.total_product
FROM counts c LEFT JOIN names n ON c.to_location = n.location_id
