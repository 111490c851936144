-- uses: sources/landed_files
SELECT
    path, tail[1] AS customer_id, tail[2] AS request_kind, tail[3] AS request_type,
    try_strptime(regexp_extract(array_to_string(tail[4:6], '/'), '^\d{4}/\d\d/\d\d$'), '%Y/%m/%d')
        ::DATE AS folder_date,
    segments[-1] AS request_id,
    len(tail) = 7 AND tail[2] = 'RECOMMENDATION_REQUEST' AND suffix(path, '.json') AS ingestible
FROM (
    SELECT path, segments, segments[list_position(segments, 'request_logging') + 1:] AS tail
    FROM landed_files
    WHERE list_contains(segments, 'request_logging')
)
