-- uses: sources/landed_lines
-- The lines of the failure feed that have a readable time.
SELECT
    segments[-5] AS endpoint,
    regexp_full_match(record ->> 'statusCode', '5\d\d') AS server_error,
    record ->> 'requestTime' AS written,
    CASE
        WHEN regexp_matches(written, '(Z|[+-]\d\d:\d\d)$')
            THEN TRY_CAST(written AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        ELSE TRY_CAST(written AS TIMESTAMP)
    END AS failed_at
FROM landed_lines
WHERE feed = 'failed_requests' AND failed_at IS NOT NULL
