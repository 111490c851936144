WITH typed AS (
    SELECT
        TRY_CAST(regexp_extract(COLUMNS('^(?:\w+_)?id$'), '^(-?\d{1,18})(?:\.0)?$', 1) AS BIGINT),
        TRY_CAST(regexp_extract(requested_ship_date, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS requested_ship_date,
        TRY_CAST(regexp_extract(order_total, '^-?\d{1,10}(?:\.\d{1,2})?$') AS DECIMAL(12, 2))
            AS order_total,
        CASE lower(is_deleted) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_deleted,
        TRY_CAST(
            regexp_extract(COLUMNS('_datetime$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?$')
            AS TIMESTAMP
        ),
        original
    FROM bronze_orders AS original
)
SELECT
    id, customer_id, original.order_number, integration_id, warehouse_id, original.status,
    original.destination_postal_code, requested_ship_date, order_total, original.products,
    original.notes, reship_of_id, is_deleted, added_datetime, modified_datetime,
    array_to_string(
        [
            name FOR name IN json_keys(to_json(original))
            IF (to_json(original) ->> name) IS NOT NULL AND json_type(to_json(typed), name) = 'NULL'
        ],
        ','
    ) AS bad_columns
FROM typed
