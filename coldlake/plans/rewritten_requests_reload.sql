-- uses: operators/requests, sources/landed_lines
WITH rewritten AS (
    SELECT path
    FROM landed_files
    JOIN (SELECT input_file_name AS path, max(processed_time) AS loaded FROM requests GROUP BY 1)
        USING (path)
    WHERE landed_at > loaded AND landed_at <= TIMESTAMP '2022-09-30 18:00:00'
), present AS (
    SELECT path, record ->> 'orders' AS orders, record ->> 'timestamp' AS spelled
    FROM landed_lines
    SEMI JOIN rewritten USING (path)
), afterwards AS (
    SELECT input_file_name, processed_time, requested_at, coalesce(len(options), 0) AS options
    FROM requests
    WHERE input_file_name NOT IN (FROM rewritten)
    UNION ALL
    SELECT
        path,
        TIMESTAMP '2022-09-30 18:00:00',
        CASE
            WHEN regexp_matches(spelled, '(Z|[+-]\d\d:\d\d)$')
                THEN TRY_CAST(spelled AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE TRY_CAST(spelled AS TIMESTAMP)
        END,
        CASE
            WHEN orders IS NULL OR NOT json_valid(orders) THEN 0
            WHEN json_type(orders) = 'OBJECT' THEN 1
            WHEN json_type(orders, '$[*]') <@ ['OBJECT', 'NULL'] THEN json_array_length(orders)
            ELSE 0
        END
    FROM present
)
SELECT
    input_file_name,
    input_file_name IN (FROM rewritten) AS reloaded,
    count(processed_time) AS bronze_rows,
    coalesce(sum(options), 0)::BIGINT AS silver_rows,
    max(processed_time) AS last_processed,
    max(requested_at) FILTER (options > 0) AS last_requested
FROM (SELECT DISTINCT input_file_name FROM bronze_requests)
LEFT JOIN afterwards USING (input_file_name)
GROUP BY input_file_name
