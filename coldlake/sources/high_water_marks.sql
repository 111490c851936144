WITH ids AS (
    SELECT table_name, CASE WHEN regexp_full_match(id, '-?\d{1,18}') THEN id::BIGINT END AS number
    FROM (
        SELECT 'bronze_orders' AS table_name, id FROM bronze_orders
        UNION ALL SELECT 'bronze_carrier_ziptable', id FROM bronze_carrier_ziptable
    )
    UNION ALL SELECT 'src_orders', id FROM src_orders
    UNION ALL SELECT 'src_carrier_ziptable', id FROM src_carrier_ziptable
)
SELECT
    name AS table_name, count(ids.table_name) AS row_count, max(number) AS max_id,
    count(ids.table_name) - count(number) AS unreadable_ids
FROM unnest(['src_orders', 'src_carrier_ziptable', 'bronze_orders', 'bronze_carrier_ziptable'])
    AS tables (name)
LEFT JOIN ids ON ids.table_name = name
GROUP BY name
