WITH held AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_lines r
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
),
single AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, a.orders AS a_orders, b.orders AS b_orders,
       pair_orders * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
