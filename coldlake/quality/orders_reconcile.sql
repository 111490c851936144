-- uses: quality/source_cells, plans/upsert_orders
WITH compared AS (
    SELECT
        key AS id, count(cells) > 0 AS in_source, count(held) AS bronze_rows,
        count(*) FILTER (cells IS NOT NULL AND held IS NOT NULL AND cells IS DISTINCT FROM held)
            AS stale_rows
    FROM (SELECT key, cells FROM source_cells WHERE table_name = 'orders')
    FULL JOIN (SELECT id AS key, [*COLUMNS(*)] AS held FROM upsert_orders) USING (key)
    GROUP BY key
)
SELECT
    id,
    CASE
        WHEN bronze_rows = 0 THEN 'missing'
        WHEN NOT in_source THEN 'extra'
        WHEN stale_rows > 0 THEN 'stale'
        WHEN bronze_rows > 1 THEN 'repeated'
    END AS finding,
    bronze_rows, stale_rows
FROM compared
WHERE finding IS NOT NULL
