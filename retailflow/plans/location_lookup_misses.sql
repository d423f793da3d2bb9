-- Location ids of valid lines with no location document, per role.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
),
used AS (SELECT 'to' AS role, to_location AS location_id FROM valid
         UNION ALL SELECT 'from', from_location FROM valid)
SELECT role, location_id, count(*) AS line_count FROM used u
WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = u.location_id)
GROUP BY role, location_id
