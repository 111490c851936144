WITH marked AS (
    SELECT
        *,
        [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY id ORDER BY extract_time)
            AS opens
    FROM (SELECT DISTINCT * FROM order_extracts)
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY extract_time))::INTEGER AS version
    FROM marked
)
SELECT
    id, version, status,
    arg_min(modified_datetime, extract_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS extracts
FROM numbered
GROUP BY id, version, status
