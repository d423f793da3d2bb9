-- Every raw line, blocked when its address was listed at or before it arrived.
SELECT r.*, EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address AND f.listed_at <= r.arrived_at) AS blocked
FROM raw_order_lines r
