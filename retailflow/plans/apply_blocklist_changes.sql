WITH timed AS (
    SELECT ip_address,
           CASE WHEN regexp_full_match(time, '[0-9]+') THEN make_timestamp(TRY_CAST(time AS BIGINT) * 1000)
                WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(time AS TIMESTAMP) END AS event_time
    FROM raw_order_lines WHERE order_id IS NOT NULL
),
landed AS (
    SELECT CAST(event_time AS DATE) AS event_date,
           NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = t.ip_address) AS stays
    FROM timed t
    WHERE event_time IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM fraud_ips f WHERE f.ip_address = t.ip_address AND f.listed_at < TIMESTAMP '2026-02-09 00:00:00')
)
SELECT event_date, count(*) AS lines_before, count(*) FILTER (WHERE stays) AS lines_after,
       CASE WHEN count(*) = count(*) FILTER (WHERE stays) THEN 'unchanged' WHEN count(*) FILTER (WHERE stays) = 0 THEN 'removed' ELSE 'rewritten' END AS change
FROM landed GROUP BY event_date
