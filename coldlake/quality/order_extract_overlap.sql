WITH versions AS (
    SELECT
        id, extract_time, [UNPACK(COLUMNS(* EXCLUDE (extract_time))::VARCHAR)] AS cells
    FROM order_extracts
), compared AS (
    SELECT *, lag(cells) OVER (PARTITION BY id ORDER BY extract_time) AS previous
    FROM (SELECT *, count(*) AS copies FROM versions GROUP BY ALL)
)
SELECT
    extract_time,
    sum(copies)::BIGINT AS row_count,
    count(*) FILTER (previous IS NULL) AS first_rows,
    count(previous) FILTER (previous IS DISTINCT FROM cells) AS changed_rows,
    count(previous) FILTER (previous IS NOT DISTINCT FROM cells) AS unchanged_rows,
    sum(copies - 1)::BIGINT AS repeated_rows
FROM compared
GROUP BY extract_time
