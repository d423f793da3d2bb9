WITH placed AS (
    SELECT m.msg_id, o.source_partition, o.source_offset FROM order_messages m LEFT JOIN message_offsets o USING (msg_id)
),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY source_partition, source_offset ORDER BY msg_id) > 1 AS again,
           max(source_offset) OVER (PARTITION BY source_partition ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM placed WHERE source_partition IS NOT NULL
)
SELECT source_partition, count(*) AS message_count, min(source_offset) AS first_offset, max(source_offset) AS last_offset,
       max(source_offset) - min(source_offset) + 1 - count(DISTINCT source_offset) AS missing_offsets,
       count(*) FILTER (WHERE again) AS reread_messages, count(*) FILTER (WHERE NOT again AND source_offset < before) AS disordered_messages
FROM judged GROUP BY source_partition
UNION ALL
SELECT NULL, count(*), NULL, NULL, NULL, NULL, NULL FROM placed WHERE source_partition IS NULL HAVING count(*) > 0
