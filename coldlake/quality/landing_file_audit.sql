-- uses: sources/landed_lines
SELECT
    feed, landed_at::DATE AS landed_day,
    count(*) AS files,
    sum(strlen(content))::BIGINT AS bytes,
    coalesce(sum(filled), 0)::BIGINT AS lines,
    coalesce(sum(filled - readable), 0)::BIGINT AS bad_lines,
    count(*) - count(filled) AS empty_files
FROM landed_files
LEFT JOIN (
    SELECT path, count(*) AS filled, count(record) AS readable FROM landed_lines GROUP BY path
) USING (path)
GROUP BY ALL
