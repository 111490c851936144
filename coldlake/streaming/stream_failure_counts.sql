-- uses: operators/failed_calls
SELECT
    endpoint,
    time_bucket(INTERVAL 15 MINUTE, failed_at) - to_minutes(earlier) AS window_start,
    count(*) AS failures,
    count(*) FILTER (server_error) AS server_errors
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM failed_calls)
GROUP BY ALL
