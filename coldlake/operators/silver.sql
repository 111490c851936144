-- uses: operators/requests
-- One flat row per recommended option.
SELECT
    item ->> 'box_insulated' AS box_insulated,
    item ->> 'box_insulation_thickness_inches' AS box_insulation_thickness_inches,
    item ->> 'box_internal_dimensions' AS box_internal_dimensions,
    item ->> 'box_sku' AS box_sku,
    item ->> 'box_volume' AS box_volume,
    item ->> 'box_volume_usable' AS box_volume_usable,
    item ->> 'box_volume_usable_reduction_factor' AS box_volume_usable_reduction_factor,
    item ->> 'carrier_code' AS carrier_code,
    item ->> 'carrier_service_code' AS carrier_service_code,
    item ->> 'carrier_time_in_transit' AS carrier_time_in_transit,
    item ->> 'custom_rule_applied' AS custom_rule_applied,
    item ->> 'destination_postal_code' AS destination_postal_code,
    item ->> 'dry_ice_volume' AS dry_ice_volume,
    item ->> 'estimated_delivery_date' AS estimated_delivery_date,
    item ->> 'estimated_ship_date' AS estimated_ship_date,
    item ->> 'option_rank' AS option_rank,
    item ->> 'line_haul_code' AS line_haul_code,
    item ->> 'max_temp_f' AS max_temp_f,
    item ->> 'order_box_id' AS order_box_id,
    item ->> 'order_id' AS order_id,
    item ->> 'order_perishability_id' AS order_perishability_id,
    item ->> 'order_rules_type' AS order_rules_type,
    item ->> 'order_weight' AS order_weight,
    item ->> 'origin_postal_code' AS origin_postal_code,
    item ->> 'product_dry_ice_volume' AS product_dry_ice_volume,
    item ->> 'product_volume' AS product_volume,
    item ->> 'products' AS products,
    item ->> 'products_unfulfillable_by_facility_total' AS products_unfulfillable_by_facility_total,
    item ->> 'profile_settings_id' AS profile_settings_id,
    item ->> 'recommendation_configuration_values' AS recommendation_configuration_values,
    item ->> 'recommended_only' AS recommended_only,
    item ->> 'refrigerant' AS refrigerant,
    item ->> 'saturday_delivery' AS saturday_delivery,
    item ->> 'sunday_delivery' AS sunday_delivery,
    item ->> 'warehouse_code' AS warehouse_code,
    item ->> 'warehouse_customer_internal_id' AS warehouse_customer_internal_id,
    item ->> 'weather_impact' AS weather_impact,
    item ->> 'weather_impact_total' AS weather_impact_total,
    profile_id, use_profile, config, features, async_origin, requested_at AS "timestamp",
    input_file_name, request_id, customer_id, request_type, processed_time
FROM (SELECT * EXCLUDE (orders_requested, orders, options), unnest(options) AS item FROM requests)
