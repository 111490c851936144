-- uses: quality/source_cells, quality/bronze_cells
WITH compared AS (
    SELECT table_name, key, modified, bool_or(cells IS DISTINCT FROM held) AS behind
    FROM source_cells LEFT JOIN bronze_cells USING (table_name, key)
    WHERE number > 0
    GROUP BY ALL
), lengths AS (
    SELECT table_name, unnest([0, 1, 2, 4, 7, 30, 90]) AS days_back
    FROM unnest(['orders', 'carrier_ziptable']) AS tables (table_name)
), windows AS (
    SELECT *, coalesce(modified >= DATE '2022-09-30' - days_back, false) AS inside
    FROM lengths LEFT JOIN compared USING (table_name)
)
SELECT
    table_name, days_back,
    count(*) FILTER (inside) AS rows_read,
    count(*) FILTER (behind AND inside) AS repaired,
    count(*) FILTER (behind AND NOT inside) AS missed
FROM windows
GROUP BY ALL
