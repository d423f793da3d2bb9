-- Ids present in two or more rows of the catalogue or the locations.
SELECT 'product' AS dimension, product_id AS id, count(*) AS copies, min(load_seq) AS winner_load_seq,
       count(DISTINCT (product_name, route_id, category)) > 1 AS values_differ
FROM products GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'location', CAST(location_id AS BIGINT), count(*), min(load_seq),
       count(DISTINCT (location, logistic_id, name)) > 1
FROM locations GROUP BY location_id HAVING count(*) >= 2
