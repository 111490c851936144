-- uses: operators/requests
SELECT
    request_id, count(*) AS row_count, count(DISTINCT body) AS bodies,
    count(DISTINCT input_file_name) AS paths, count(DISTINCT processed_time) AS loads
FROM (
    SELECT
        *,
        [orders_requested, orders, profile_id, use_profile, config, features, async_origin,
            "timestamp"] AS body
    FROM requests
)
WHERE list_count(body) > 0
GROUP BY request_id
HAVING row_count > bodies
