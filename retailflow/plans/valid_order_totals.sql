-- Total of each order over its lines that passed the IP blocklist.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
)
SELECT order_id, CAST(SUM(CAST(product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
FROM valid WHERE order_id IS NOT NULL GROUP BY order_id
