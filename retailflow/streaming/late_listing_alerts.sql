SELECT l.order_id, l.ip_address, l.product_id, l.product_price, l.arrived_at, f.listed_at
FROM raw_order_lines l
JOIN (SELECT ip_address, min(listed_at) AS listed_at FROM fraud_ips GROUP BY ip_address) f USING (ip_address)
WHERE f.listed_at > l.arrived_at AND f.listed_at <= l.arrived_at + INTERVAL 72 HOUR
