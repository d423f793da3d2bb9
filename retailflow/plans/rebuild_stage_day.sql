-- Valid-stage rows of the earliest UTC event day that has a valid line.
WITH valid AS (
    SELECT r.* FROM raw_order_lines r
    WHERE NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address)
),
timed AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS event_time FROM valid WHERE order_id IS NOT NULL),
chosen AS (SELECT min(CAST(event_time AS DATE)) AS d FROM timed)
SELECT order_id, time, ip_address, product_id, order_qty, from_location, to_location, unit_of_measures, uom_type, product_price, arrived_at, customer_note, event_time FROM timed
WHERE CAST(event_time AS DATE) = (SELECT d FROM chosen)
