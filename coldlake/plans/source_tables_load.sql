-- uses: plans/listed_tables, plans/upsert_orders, plans/upsert_carrier_ziptable
WITH counts (name, taken, held) AS (
    SELECT 'customers', count(*), count(*) FROM src_customers
    UNION ALL SELECT 'integrations', count(*), count(*) FROM src_integrations
    UNION ALL SELECT 'warehouses_carriers', count(*), count(*) FROM src_warehouses_carriers
    UNION ALL SELECT 'shipments', count(*), count(*) FROM src_shipments
    UNION ALL SELECT 'orders', (SELECT count(*) FROM incremental_scan), count(*) FROM upsert_orders
    UNION ALL SELECT 'carrier_ziptable', (SELECT count(*) FROM lane_changes), count(*)
    FROM upsert_carrier_ziptable
)
SELECT
    'beta.' || name AS table_name, mode,
    coalesce(taken, 0) AS rows_in, coalesce(held, 0) AS rows_out,
    CASE WHEN mode = 'skip' THEN 'skipped' WHEN taken > 0 THEN 'loaded' ELSE 'empty' END AS status
FROM listed_tables LEFT JOIN counts USING (name)
