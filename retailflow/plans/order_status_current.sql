-- Current status of every order: the furthest stage reached.
WITH routes AS (
    SELECT product_id, route_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
), blocked_flag AS (
    SELECT r.order_id, r.product_id,
           EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address) AS blocked
    FROM raw_order_lines r WHERE r.order_id IS NOT NULL
),
reach AS (
    SELECT b.order_id,
           max(CASE WHEN NOT b.blocked THEN 1 ELSE 0 END) AS has_valid,
           max(CASE WHEN NOT b.blocked AND (p.route_id IS NULL OR p.route_id <> 1) THEN 1 ELSE 0 END) AS has_external
    FROM blocked_flag b LEFT JOIN routes p ON b.product_id = p.product_id
    GROUP BY b.order_id
),
current_status AS (
    SELECT order_id,
           CASE WHEN has_external = 1 THEN 'external_routed' WHEN has_valid = 1 THEN 'routed' ELSE 'generated' END AS status,
           CAST(CASE WHEN has_external = 1 THEN 5 WHEN has_valid = 1 THEN 4 ELSE 1 END AS INTEGER) AS stage_rank
    FROM reach
)
SELECT order_id, status, stage_rank FROM current_status
