-- Stage messages that cannot become typed order lines, with the first reason that applies.
WITH objects AS (
    SELECT msg_id, arrived_at, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM order_messages
),
typed AS (
    SELECT *,
        CASE WHEN is_object THEN
            coalesce(json_type(value, '$.order_id') IN ('NULL') OR (json_type(value, '$.order_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(value, '$.order_id') AS BIGINT) IS NOT NULL), true)
        AND coalesce(json_type(value, '$.product_id') IN ('NULL') OR (json_type(value, '$.product_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(value, '$.product_id') AS BIGINT) IS NOT NULL), true)
        AND coalesce(json_type(value, '$.order_qty') IN ('NULL') OR (json_type(value, '$.order_qty') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(value, '$.order_qty') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(value, '$.from_location') IN ('NULL') OR (json_type(value, '$.from_location') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(value, '$.from_location') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(value, '$.to_location') IN ('NULL') OR (json_type(value, '$.to_location') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(value, '$.to_location') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(value, '$.unit_of_measures') IN ('NULL') OR (json_type(value, '$.unit_of_measures') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(value, '$.unit_of_measures') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(value, '$.product_price') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
        AND coalesce(json_type(value, '$.time') IN ('NULL', 'VARCHAR'), true)
        AND coalesce(json_type(value, '$.ip_address') IN ('NULL', 'VARCHAR'), true)
        AND coalesce(json_type(value, '$.uom_type') IN ('NULL', 'VARCHAR'), true)
        END AS types_ok
    FROM objects
),
fields AS (
    SELECT msg_id, arrived_at, value, is_object, types_ok,
        CASE WHEN types_ok THEN TRY_CAST(json_extract(value, '$.order_id') AS BIGINT) END AS order_id,
        CASE WHEN types_ok THEN json_extract_string(value, '$.time') END AS time,
        CASE WHEN types_ok THEN json_extract_string(value, '$.ip_address') END AS ip_address,
        CASE WHEN types_ok THEN TRY_CAST(json_extract(value, '$.product_id') AS BIGINT) END AS product_id,
        CASE WHEN types_ok THEN TRY_CAST(json_extract(value, '$.order_qty') AS INTEGER) END AS order_qty,
        CASE WHEN types_ok THEN TRY_CAST(json_extract(value, '$.from_location') AS INTEGER) END AS from_location,
        CASE WHEN types_ok THEN TRY_CAST(json_extract(value, '$.to_location') AS INTEGER) END AS to_location,
        CASE WHEN types_ok THEN TRY_CAST(json_extract(value, '$.unit_of_measures') AS INTEGER) END AS unit_of_measures,
        CASE WHEN types_ok THEN json_extract_string(value, '$.uom_type') END AS uom_type,
        CASE WHEN types_ok THEN TRY_CAST(json_extract(value, '$.product_price') AS DOUBLE) END AS product_price
    FROM typed
),
classified AS (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]+') THEN epoch_ms(TRY_CAST(time AS BIGINT))
            WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(time AS TIMESTAMP) END AS event_time FROM fields
),
decided AS (
    SELECT *, CASE WHEN NOT is_object THEN 'not_json_object'
                   WHEN NOT types_ok THEN 'bad_field_type'
                   WHEN order_id IS NULL THEN 'missing_order_id'
                   WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM classified
)
SELECT msg_id, arrived_at, value, reason FROM decided WHERE reason IS NOT NULL
