-- uses: operators/requests
SELECT
    input_file_name, processed_time,
    CASE
        WHEN coalesce(
            orders_requested, orders, profile_id, use_profile, config, features, async_origin,
            "timestamp"
        ) IS NULL THEN 'unreadable_line'
        WHEN orders IS NULL OR regexp_full_match(orders, '[ \t\r\n]*') THEN 'no_orders'
        WHEN NOT json_valid(orders) THEN 'malformed'
        WHEN json_type(orders) <> 'ARRAY' THEN 'scalar'
        WHEN json_array_length(orders) = 0 THEN 'empty_array'
        ELSE 'bad_element'
    END AS reason
FROM requests
WHERE coalesce(len(options), 0) = 0
