-- Valid lines whose product is not in the catalogue, per product.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
)
SELECT product_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count, CAST(SUM(CAST(product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM valid v WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = v.product_id)
GROUP BY product_id
