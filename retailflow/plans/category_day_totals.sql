-- Valid lines, units and amount per category and UTC event day.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
), routes AS (
    SELECT product_id, route_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
    ) WHERE rn = 1
),
lines AS (SELECT v.*, p.category, CAST(CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS DATE) AS event_date
          FROM valid v LEFT JOIN routes p ON v.product_id = p.product_id)
SELECT event_date, category, count(*) AS line_count, CAST(sum(order_qty) AS BIGINT) AS qty_sum, CAST(SUM(CAST(product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM lines WHERE event_date IS NOT NULL GROUP BY 1, 2
