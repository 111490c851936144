-- Bronze requests with their path fields, their time in UTC and the list of their options.
SELECT
    * REPLACE (processed_time AT TIME ZONE 'UTC' AS processed_time),
    string_split(input_file_name, '/')[-1] AS request_id,
    string_split(input_file_name, '/')[7] AS customer_id,
    string_split(input_file_name, '/')[9] AS request_type,
    CASE
        WHEN regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$')
            THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        ELSE TRY_CAST("timestamp" AS TIMESTAMP)
    END AS requested_at,
    CASE WHEN json_valid(orders) THEN
        CASE
            WHEN json_type(orders) = 'OBJECT' THEN [orders::JSON]
            WHEN json_type(orders, '$[*]') <@ ['OBJECT', 'NULL'] THEN json_extract(orders, '$[*]')
        END
    END AS options
FROM bronze_requests
