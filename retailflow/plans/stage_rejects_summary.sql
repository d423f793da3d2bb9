-- Rejected stage rows per stage, UTC event day and reason.
WITH routes AS (
    SELECT product_id, route_id FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
),
lines AS (
    SELECT r.order_id,
           CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
                WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(time AS TIMESTAMP) END AS event_time,
           EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address) AS blocked, p.route_id
    FROM raw_order_lines r LEFT JOIN routes p ON r.product_id = p.product_id
),
rejected AS (SELECT * FROM lines WHERE order_id IS NULL OR event_time IS NULL),
staged AS (
    SELECT 'raw' AS stage, * FROM rejected
    UNION ALL SELECT 'valid', * FROM rejected WHERE NOT blocked
    UNION ALL SELECT 'enriched', * FROM rejected WHERE NOT blocked
    UNION ALL SELECT 'internal', * FROM rejected WHERE NOT blocked AND route_id = 1
)
SELECT stage, CAST(event_time AS DATE) AS event_date,
       CASE WHEN order_id IS NULL THEN 'missing_order_id' ELSE 'bad_time' END AS reason, count(*) AS line_count
FROM staged GROUP BY 1, 2, 3
