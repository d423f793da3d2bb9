-- Each product id with its first-loaded catalogue entry.
SELECT product_id, product_name, route_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_seq) AS rn FROM products
) WHERE rn = 1
