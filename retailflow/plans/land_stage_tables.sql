-- Landed lines per stage and UTC event day.
WITH routes AS (
    SELECT product_id, route_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
),
lines AS (
    SELECT r.order_id, CAST(CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS DATE) AS event_date,
           EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address) AS blocked, p.route_id
    FROM raw_order_lines r LEFT JOIN routes p ON r.product_id = p.product_id
),
landed AS (SELECT * FROM lines WHERE order_id IS NOT NULL AND event_date IS NOT NULL),
staged AS (
    SELECT 'raw' AS stage, event_date FROM landed
    UNION ALL SELECT 'valid', event_date FROM landed WHERE NOT blocked
    UNION ALL SELECT 'enriched', event_date FROM landed WHERE NOT blocked
    UNION ALL SELECT 'internal', event_date FROM landed WHERE NOT blocked AND route_id = 1
)
SELECT stage, event_date, count(*) AS line_count FROM staged GROUP BY 1, 2
