-- uses: operators/best_options
SELECT
    customer_id, order_id, "timestamp" AS recommended_at, request_id, carrier_service_code,
    warehouse_code, box_sku, refrigerant
FROM best_options
QUALIFY row_number() OVER (
    PARTITION BY customer_id, order_id
    ORDER BY "timestamp" DESC, request_id DESC, carrier_service_code DESC NULLS LAST,
        warehouse_code DESC NULLS LAST, box_sku DESC NULLS LAST, refrigerant DESC NULLS LAST
) = 1
