-- uses: operators/best_options
SELECT
    box.id AS shipment_id, request_id, "timestamp" AS recommended_at,
    carrier_service_code AS recommended_service,
    TRY_CAST(regexp_extract(carrier_time_in_transit, '^\d{1,9}$') AS INTEGER) AS recommended_days,
    observed_tnt::BIGINT - recommended_days AS days_over
FROM src_shipments AS box
LEFT JOIN best_options
    ON best_options.order_id = box.order_id::VARCHAR AND "timestamp" <= created_dttm
QUALIFY row_number() OVER (
    PARTITION BY box.id
    ORDER BY "timestamp" DESC, request_id DESC, carrier_service_code DESC NULLS LAST,
        recommended_days DESC NULLS LAST
) = 1
