-- Raw lines without an order id or a readable order time.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS event_time FROM raw_order_lines)
SELECT order_id, time, ip_address, product_id, order_qty, from_location, to_location, unit_of_measures, uom_type, product_price, arrived_at, customer_note,
       CASE WHEN order_id IS NULL THEN 'missing_order_id' ELSE 'bad_time' END AS reason
FROM timed WHERE order_id IS NULL OR event_time IS NULL
