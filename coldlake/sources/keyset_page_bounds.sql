-- uses: sources/incremental_scan, sources/lane_changes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id) - 1 AS place
    FROM (
        SELECT 'orders' AS table_name, id::BIGINT AS id FROM incremental_scan
        UNION ALL SELECT 'carrier_ziptable', id::BIGINT FROM lane_changes
    )
), paged AS (
    SELECT *, (place // page_size + 1)::INTEGER AS page_number
    FROM (SELECT *, unnest([500, 10000, 300000]) AS page_size FROM numbered)
)
SELECT
    table_name, page_size, page_number,
    lag(max(id), 1, 0) OVER (PARTITION BY table_name, page_size ORDER BY page_number) AS after_id,
    min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM paged
GROUP BY table_name, page_size, page_number
