-- Payloads seen under two or more message ids.
SELECT value, count(*) AS copies, min(msg_id) AS first_msg_id, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival
FROM order_messages GROUP BY value HAVING count(*) >= 2
