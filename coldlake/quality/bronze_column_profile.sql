WITH cells AS (
    SELECT 'bronze_orders' AS table_name, *
    FROM bronze_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_carrier_ziptable', *
    FROM bronze_carrier_ziptable UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), listed AS (
    SELECT 'bronze_orders' AS table_name, column_name FROM (DESCRIBE bronze_orders)
    UNION ALL
    SELECT 'bronze_carrier_ziptable', column_name FROM (DESCRIBE bronze_carrier_ziptable)
)
SELECT
    listed.table_name, listed.column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count,
    count(*) FILTER (regexp_full_match(cell, '-?\d+\.0')) AS float_spelled,
    max(length(cell))::INTEGER AS max_length
FROM listed LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
