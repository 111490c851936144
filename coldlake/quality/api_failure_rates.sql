-- uses: sources/landed_lines
SELECT
    segments[-5] AS endpoint,
    try_strptime(regexp_extract(day_folder, '^\d{4}/\d\d/\d\d$'), '%Y/%m/%d')::DATE AS call_day,
    count(*) FILTER (feed <> 'failed_requests') AS logged_calls,
    count(*) FILTER (feed = 'failed_requests') AS failed_calls,
    failed_calls / count(*) AS failure_share
FROM landed_lines
WHERE record IS NOT NULL AND call_day IS NOT NULL AND feed NOT IN ('recommendation', 'other')
    AND endpoint IN ('get-shipment-info', 'start-store-sync', 'start-session')
GROUP BY endpoint, call_day
