-- uses: sources/landed_lines, operators/requests
WITH seen AS (
    SELECT 'request' AS level, unnest(list_distinct(json_keys(record))) AS key_name, landed_at
    FROM landed_lines
    WHERE feed = 'recommendation'
    UNION ALL
    SELECT 'recommendation', unnest(list_distinct(json_keys(item))), processed_time
    FROM (SELECT processed_time, unnest(options) AS item FROM requests)
)
SELECT level, key_name, count(*) AS objects, min(landed_at) AS first_seen
FROM seen
WHERE CASE level
    WHEN 'request' THEN key_name NOT IN (
        'orders_requested', 'orders', 'profile_id', 'use_profile', 'config', 'features',
        'async_origin', 'timestamp'
    )
    ELSE key_name NOT IN (
        'box_insulated', 'box_insulation_thickness_inches', 'box_internal_dimensions', 'box_sku',
        'box_volume', 'box_volume_usable', 'box_volume_usable_reduction_factor', 'carrier_code',
        'carrier_service_code', 'carrier_time_in_transit', 'custom_rule_applied',
        'destination_postal_code', 'dry_ice_volume', 'estimated_delivery_date',
        'estimated_ship_date', 'option_rank', 'line_haul_code', 'max_temp_f', 'order_box_id',
        'order_id', 'order_perishability_id', 'order_rules_type', 'order_weight',
        'origin_postal_code', 'product_dry_ice_volume', 'product_volume', 'products',
        'products_unfulfillable_by_facility_total', 'profile_settings_id',
        'recommendation_configuration_values', 'recommended_only', 'refrigerant',
        'saturday_delivery', 'sunday_delivery', 'warehouse_code', 'warehouse_customer_internal_id',
        'weather_impact', 'weather_impact_total'
    )
END
GROUP BY ALL
