-- Lines, orders and amount at each of the six stages.
WITH routes AS (
    SELECT product_id, route_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
),
tagged AS (
    SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address) THEN 'blocked'
                     WHEN p.route_id = 1 THEN 'internal' ELSE 'external' END AS fate
    FROM raw_order_lines r LEFT JOIN routes p ON r.product_id = p.product_id
),
staged AS (
    SELECT *, 'raw' AS stage FROM tagged
    UNION ALL SELECT *, 'blocked' FROM tagged WHERE fate = 'blocked'
    UNION ALL SELECT *, 'valid' FROM tagged WHERE fate <> 'blocked'
    UNION ALL SELECT *, 'enriched' FROM tagged WHERE fate <> 'blocked'
    UNION ALL SELECT *, fate FROM tagged WHERE fate <> 'blocked'
),
stages AS (SELECT * FROM (VALUES ('raw'), ('blocked'), ('valid'), ('enriched'), ('internal'), ('external')) s(stage)),
agg AS (SELECT stage, count(*) AS line_count, count(DISTINCT order_id) AS order_count, CAST(SUM(CAST(product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
        FROM staged GROUP BY stage)
SELECT s.stage, coalesce(a.line_count, 0) AS line_count, coalesce(a.order_count, 0) AS order_count,
       coalesce(a.amount, CAST(0 AS DECIMAL(18,2))) AS amount
FROM stages s LEFT JOIN agg a ON s.stage = a.stage
