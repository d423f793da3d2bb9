-- Nested orders that give no line, with the reason.
SELECT order_id, time, ip_address,
       CASE WHEN products IS NULL THEN 'missing_products'
            WHEN len(products) = 0 THEN 'empty_products'
            ELSE 'null_products' END AS reason
FROM nested_orders
WHERE products IS NULL OR len(products) = 0 OR len(list_filter(products, lambda x: x IS NOT NULL)) = 0
