WITH bodies AS (
    SELECT
        * REPLACE (processed_time AT TIME ZONE 'UTC' AS processed_time),
        [orders_requested, orders, profile_id, use_profile, config, features, async_origin,
            "timestamp"] AS body
    FROM bronze_requests
)
SELECT * EXCLUDE (body), count(*) OVER request AS copies
FROM bodies
WHERE list_count(body) > 0
WINDOW request AS (PARTITION BY string_split(input_file_name, '/')[-1], body)
QUALIFY row_number() OVER (request ORDER BY processed_time, input_file_name) = 1
