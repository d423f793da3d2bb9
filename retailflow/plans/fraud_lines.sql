-- Raw lines whose address is on the IP blocklist.
SELECT r.* FROM raw_order_lines r
WHERE EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
