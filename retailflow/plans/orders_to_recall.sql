-- Orders with lines that arrived before their buyer's address was first listed.
WITH routes AS (
    SELECT product_id, route_id FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
),
listed AS (SELECT ip_address, min(listed_at) AS listed_at FROM fraud_ips GROUP BY ip_address)
SELECT r.order_id, count(*) AS line_count, count(*) FILTER (WHERE p.route_id IS DISTINCT FROM 1) AS partner_lines,
       CAST(SUM(CAST(r.product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount, min(l.listed_at) AS listed_at
FROM raw_order_lines r JOIN listed l ON r.ip_address = l.ip_address LEFT JOIN routes p ON r.product_id = p.product_id
WHERE r.order_id IS NOT NULL AND l.listed_at > r.arrived_at
GROUP BY r.order_id
