-- Distinct order ids on the raw stage.
SELECT DISTINCT order_id FROM raw_order_lines WHERE order_id IS NOT NULL
