-- Totals per order id and order time over valid lines with a readable time.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
),
timed AS (SELECT order_id, product_price, CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS event_time FROM valid)
SELECT order_id, event_time, CAST(SUM(CAST(product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount, count(*) AS line_count
FROM timed WHERE order_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY order_id, event_time
