-- The twenty buyer addresses with the most distinct orders.
WITH per_ip AS (
    SELECT r.ip_address, count(DISTINCT r.order_id) AS order_count, count(*) AS line_count,
           CAST(sum(CAST(r.product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount,
           bool_or(EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)) AS blocked
    FROM raw_order_lines r WHERE r.ip_address IS NOT NULL GROUP BY r.ip_address
)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, ip_address) AS INTEGER) AS rank,
       ip_address, order_count, line_count, amount, blocked
FROM per_ip ORDER BY order_count DESC, ip_address LIMIT 20
