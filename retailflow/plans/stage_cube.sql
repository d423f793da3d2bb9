-- Valid lines with an order id and time, cubed by day, destination and unit type.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
),
lines AS (
    SELECT *, CAST(CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS DATE) AS event_date FROM valid
)
SELECT event_date, to_location, uom_type,
       CAST(GROUPING(event_date, to_location, uom_type) AS INTEGER) AS grouping_id,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(order_qty) AS BIGINT) AS qty_sum, CAST(SUM(CAST(product_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM lines WHERE order_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY CUBE (event_date, to_location, uom_type)
