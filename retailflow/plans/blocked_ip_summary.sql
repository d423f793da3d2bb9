-- Per blocked address seen in orders: lines, orders, amount and first listing.
WITH listed AS (SELECT ip_address, min(listed_at) AS first_listed FROM fraud_ips GROUP BY ip_address)
SELECT r.ip_address, count(*) AS line_count, count(DISTINCT r.order_id) AS order_count,
       CAST(sum(CAST(r.product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount, min(l.first_listed) AS first_listed
FROM raw_order_lines r JOIN listed l ON r.ip_address = l.ip_address
GROUP BY r.ip_address
