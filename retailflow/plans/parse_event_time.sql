-- Raw lines with their parsed order time and UTC day.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS event_time FROM raw_order_lines)
SELECT *, CAST(event_time AS DATE) AS event_date FROM timed
