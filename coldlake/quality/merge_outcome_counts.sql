-- uses: quality/source_cells, quality/bronze_cells
WITH paired AS (
    SELECT table_name, number, cells, held
    FROM (SELECT * FROM source_cells WHERE number > 0 AND modified >= TIMESTAMP '2022-09-29')
    FULL JOIN bronze_cells USING (table_name, key)
)
SELECT
    table_name,
    count(DISTINCT number) AS source_rows,
    count(cells) FILTER (held IS NULL) AS inserted,
    count(cells) FILTER (held IS NOT NULL AND cells IS DISTINCT FROM held) AS changed,
    count(cells) FILTER (cells IS NOT DISTINCT FROM held) AS rewritten_same,
    count(held) FILTER (cells IS NULL) AS untouched,
    count(coalesce(cells, held)) AS rows_after
FROM unnest(['orders', 'carrier_ziptable']) AS tables (table_name)
LEFT JOIN paired USING (table_name)
GROUP BY table_name
