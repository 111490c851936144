-- uses: sources/landed_lines
-- Bronze after an ingest: each row's path, whether it is new, and the silver rows it gives.
SELECT
    path,
    is_new,
    CASE
        WHEN orders IS NULL OR NOT json_valid(orders) THEN 0
        WHEN json_type(orders) = 'OBJECT' THEN 1
        WHEN json_type(orders, '$[*]') <@ ['OBJECT', 'NULL'] THEN json_array_length(orders)
        ELSE 0
    END AS options
FROM (
    SELECT input_file_name AS path, orders, false AS is_new FROM bronze_requests
    UNION ALL
    SELECT path, record ->> 'orders', true
    FROM landed_lines
    WHERE feed = 'recommendation' AND path NOT IN (SELECT input_file_name FROM bronze_requests)
)
