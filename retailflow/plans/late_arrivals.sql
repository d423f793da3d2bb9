-- Per UTC event day: lines, lines more than an hour late, largest lag in seconds.
WITH timed AS (SELECT arrived_at, CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS event_time FROM raw_order_lines),
lagged AS (SELECT CAST(event_time AS DATE) AS event_date,
                  (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS lag
           FROM timed WHERE event_time IS NOT NULL)
SELECT event_date, count(*) AS line_count, count(*) FILTER (WHERE lag > 3600) AS late_lines,
       CAST(max(lag) AS DOUBLE) AS max_lag_seconds
FROM lagged GROUP BY event_date
