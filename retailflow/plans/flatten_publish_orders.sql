-- One line per non-null product of every nested order, numbered by list position.
SELECT o.order_id, CAST(i AS INTEGER) AS line_no, o.time, o.ip_address,
       o.products[i].product_id AS product_id, o.products[i].order_qty AS order_qty,
       o.products[i].from_location AS from_location, o.products[i].to_location AS to_location,
       o.products[i].unit_of_measures AS unit_of_measures, o.products[i].uom_type AS uom_type,
       o.products[i].product_price AS product_price
FROM nested_orders o, LATERAL (SELECT unnest(generate_series(1, len(o.products))) AS i)
WHERE o.products[i] IS NOT NULL
