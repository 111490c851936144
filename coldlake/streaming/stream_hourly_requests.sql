-- uses: operators/requests
SELECT
    customer_id, date_trunc('hour', requested_at) AS hour_start,
    count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM (SELECT DISTINCT customer_id, request_id, requested_at FROM requests)
WHERE requested_at IS NOT NULL
GROUP BY ALL
