-- Lines, blocked lines and blocked share per UTC event day.
WITH lines AS (
    SELECT CAST(CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS DATE) AS event_date,
           EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = r.ip_address) AS blocked
    FROM raw_order_lines r
)
SELECT event_date, count(*) AS line_count, count(*) FILTER (WHERE blocked) AS blocked_lines,
       CAST(count(*) FILTER (WHERE blocked) AS DOUBLE) / count(*) AS blocked_share
FROM lines WHERE event_date IS NOT NULL GROUP BY event_date
