-- uses: operators/silver
WITH typed AS (
    SELECT
        request_id, customer_id, "timestamp" AS requested_at, order_id, warehouse_code,
        carrier_service_code, box_sku,
        CASE lower(box_insulated) WHEN 'true' THEN true WHEN 'false' THEN false END
            AS box_insulated,
        TRY_CAST(
            regexp_extract(COLUMNS(['option_rank', 'carrier_time_in_transit']), '^\d{1,9}$')
            AS INTEGER
        ),
        TRY_CAST(regexp_extract(COLUMNS('^estimated_\w+_date$'), '^\d{4}-\d\d-\d\d$') AS DATE),
        TRY_CAST(
            regexp_extract(
                COLUMNS([
                    'max_temp_f', 'refrigerant', 'order_weight', 'product_dry_ice_volume',
                    'box_volume_usable'
                ]),
                '^-?\d{1,9}(?:\.\d+)?$'
            ) AS DOUBLE
        )
    FROM silver
)
SELECT
    request_id, customer_id, requested_at, order_id, option_rank, warehouse_code,
    carrier_service_code, box_sku, box_insulated, carrier_time_in_transit, estimated_ship_date,
    estimated_delivery_date, max_temp_f, refrigerant, order_weight,
    CASE WHEN box_volume_usable > 0 THEN product_dry_ice_volume / box_volume_usable END AS box_fill
FROM typed
