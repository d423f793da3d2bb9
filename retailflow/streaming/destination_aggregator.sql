-- Final count of internal lines with a product per destination.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
), routes AS (
    SELECT product_id, route_id FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
)
SELECT v.to_location, count(v.product_id) AS total_product
FROM valid v LEFT JOIN routes p ON v.product_id = p.product_id
WHERE p.route_id = 1 GROUP BY v.to_location
