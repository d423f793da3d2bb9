-- How each nested order ended: its lines by fate, its total and its status.
WITH routes AS (
    SELECT product_id, route_id FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
),
lines AS (SELECT order_id, ip_address, unnest(products) AS p FROM nested_orders),
fates AS (
    SELECT l.order_id, l.p.product_price AS price,
           CASE WHEN l.ip_address IN (SELECT ip_address FROM fraud_ips) THEN 'blocked' WHEN r.route_id = 1 THEN 'internal' ELSE 'external' END AS fate
    FROM lines l LEFT JOIN routes r ON l.p.product_id = r.product_id WHERE l.p IS NOT NULL
)
SELECT order_id, count(*) AS line_count, count(*) FILTER (WHERE fate = 'blocked') AS blocked_lines,
       count(*) FILTER (WHERE fate = 'internal') AS internal_lines, count(*) FILTER (WHERE fate = 'external') AS external_lines,
       CAST(SUM(CAST(CASE WHEN fate <> 'blocked' THEN price END AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount,
       CASE WHEN bool_or(fate = 'external') THEN 'external_routed' WHEN bool_or(fate = 'internal') THEN 'routed' ELSE 'generated' END AS status
FROM fates GROUP BY order_id
