-- The ten destinations with the most internal lines.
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
),
counts AS (SELECT to_location, count(*) AS line_count FROM routed
           WHERE route = 'internal' AND to_location IS NOT NULL GROUP BY to_location)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, to_location) AS INTEGER) AS rank, to_location, line_count
FROM counts ORDER BY line_count DESC, to_location LIMIT 10
