-- uses: operators/failed_calls
WITH marked AS (
    SELECT
        *,
        failed_at - lag(failed_at) OVER (PARTITION BY endpoint ORDER BY failed_at)
            > INTERVAL 10 MINUTE AS after_pause
    FROM failed_calls
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY endpoint ORDER BY failed_at) AS burst
    FROM marked
)
SELECT
    endpoint, min(failed_at) AS started_at, max(failed_at) AS ended_at,
    count(*) AS failures, count(*) FILTER (server_error) AS server_errors
FROM numbered
GROUP BY endpoint, burst
HAVING failures >= 5
