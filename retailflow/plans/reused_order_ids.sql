-- Order ids with two or more distinct order times.
SELECT order_id, count(DISTINCT time) AS time_values, count(*) AS line_count
FROM raw_order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT time) >= 2
