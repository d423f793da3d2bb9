-- Orders with valid lines on both routes.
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
SELECT order_id,
       count(*) FILTER (WHERE route = 'internal') AS internal_lines,
       count(*) FILTER (WHERE route = 'external') AS external_lines,
       CAST(sum(CAST(product_price AS DECIMAL(18,2))) FILTER (WHERE route = 'internal') AS DECIMAL(18,2)) AS internal_amount,
       CAST(sum(CAST(product_price AS DECIMAL(18,2))) FILTER (WHERE route = 'external') AS DECIMAL(18,2)) AS external_amount
FROM routed WHERE order_id IS NOT NULL GROUP BY order_id
HAVING count(*) FILTER (WHERE route = 'internal') > 0 AND count(*) FILTER (WHERE route = 'external') > 0
