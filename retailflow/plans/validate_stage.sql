-- Raw lines whose address is not on the IP blocklist.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
)
SELECT * FROM valid
