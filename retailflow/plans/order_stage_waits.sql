WITH reached AS (
    SELECT order_id, list_position(['generated', 'validated', 'enriched', 'routed', 'external_routed'], status) AS rank, status, min(changed_at) AS at
    FROM status_log
    WHERE order_id IS NOT NULL AND status IN ('generated', 'validated', 'enriched', 'routed', 'external_routed')
    GROUP BY ALL
),
waits AS (
    SELECT CAST(b.at AS DATE) AS event_date, b.status, epoch_us(b.at) - epoch_us(a.at) AS wait
    FROM reached a JOIN reached b ON a.order_id = b.order_id AND b.rank = a.rank + 1
)
SELECT event_date, status, count(*) AS order_count, avg(wait) / 1e6 AS avg_seconds,
       quantile_disc(wait, 0.95) / 1e6 AS p95_seconds, max(wait) / 1e6 AS max_seconds
FROM waits GROUP BY event_date, status
