-- The stage funnel per UTC event day.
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
)
SELECT CAST(CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS DATE) AS event_date, stage, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, CAST(SUM(CAST(product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM staged GROUP BY 1, 2
