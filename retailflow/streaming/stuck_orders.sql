WITH entered AS (
    SELECT order_id, status, min(changed_at) AS since,
           list_position(['generated', 'validated', 'enriched', 'routed', 'external_routed'], status) AS rank
    FROM status_log
    WHERE order_id IS NOT NULL AND status IN ('generated', 'validated', 'enriched', 'routed', 'external_routed')
    GROUP BY order_id, status
),
stays AS (
    SELECT a.order_id, a.status, a.since, a.rank,
           coalesce(min(b.since), (SELECT max(changed_at) FROM status_log WHERE order_id IS NOT NULL
                                   AND status IN ('generated', 'validated', 'enriched', 'routed', 'external_routed'))) AS until
    FROM entered a LEFT JOIN entered b ON a.order_id = b.order_id AND b.rank > a.rank
    GROUP BY a.order_id, a.status, a.since, a.rank
)
SELECT order_id, status, since FROM stays WHERE rank <= 3 AND until - since > INTERVAL 1 HOUR
