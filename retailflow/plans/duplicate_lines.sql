-- Sets of identical raw lines with two or more members.
SELECT order_id, time, ip_address, product_id, order_qty, from_location, to_location, unit_of_measures, uom_type, product_price, arrived_at, customer_note, count(*) AS copies FROM raw_order_lines
GROUP BY ALL HAVING count(*) >= 2
