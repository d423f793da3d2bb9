-- Internal lines and units per source and destination.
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
)
SELECT from_location, to_location, count(*) AS line_count, CAST(sum(order_qty) AS BIGINT) AS qty_sum
FROM routed WHERE route = 'internal' GROUP BY 1, 2
