-- Landed files with their feed, the parts of their path, their time in UTC and all their lines.
SELECT
    path,
    content,
    modified_time AT TIME ZONE 'UTC' AS landed_at,
    string_split(path, '/') AS segments,
    array_to_string(segments[-4:-2], '/') AS day_folder,
    CASE
        WHEN NOT suffix(path, '.json') THEN 'other'
        WHEN segments[-9:-8] = ['_v2', 'request_logging']
            AND segments[-6] = 'RECOMMENDATION_REQUEST'
            THEN 'recommendation'
        WHEN segments[-6] = 'api_requests'
            AND segments[-5] IN ('get-shipment-info', 'start-store-sync', 'start-session')
            THEN segments[-5]
        WHEN segments[-7:-6] = ['api_requests', 'failed_requests'] THEN 'failed_requests'
        ELSE 'other'
    END AS feed,
    regexp_split_to_array(content, '\r\n|\r|\n') AS all_lines
FROM landing_files
