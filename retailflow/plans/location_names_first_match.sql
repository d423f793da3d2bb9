-- Each location id with its first-loaded document's name and logistics code.
SELECT location_id, name, logistic_id FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY load_seq) AS rn FROM locations
) WHERE rn = 1
