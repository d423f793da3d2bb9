SELECT order_id,
       CAST(sum(CAST(product_price AS DECIMAL(18, 2))) FILTER (WHERE arrived_at < TIMESTAMP '2026-02-09 00:00:00') AS DECIMAL(18, 2)) AS saved_total,
       CAST(sum(CAST(product_price AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS final_total
FROM raw_order_lines
WHERE order_id IS NOT NULL AND (ip_address IS NULL OR ip_address NOT IN (SELECT ip_address FROM fraud_ips WHERE ip_address IS NOT NULL))
GROUP BY order_id
