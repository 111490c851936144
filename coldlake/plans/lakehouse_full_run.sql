-- uses: plans/source_tables_load, plans/refreshed_bronze
WITH counts (name, row_count) AS (
    SELECT table_name[len('beta.') + 1:], rows_out FROM source_tables_load
    WHERE mode = 'snapshot' AND status = 'loaded'
    UNION ALL
    SELECT 'orders', count(*) FROM upsert_orders
    UNION ALL
    SELECT 'carrier_ziptable', count(*) FROM upsert_carrier_ziptable
    UNION ALL
    SELECT 'order_recommendation_history_bronze', count(*) FROM refreshed_bronze
    UNION ALL
    SELECT 'order_recommendation_history_silver', coalesce(sum(options), 0)::BIGINT
    FROM refreshed_bronze
)
SELECT name AS table_name, row_count, column_count
FROM counts JOIN (
    VALUES ('customers', 9), ('integrations', 5), ('warehouses_carriers', 9), ('shipments', 52),
        ('orders', 15), ('carrier_ziptable', 11), ('order_recommendation_history_bronze', 10),
        ('order_recommendation_history_silver', 12)
) AS widths (name, column_count) USING (name)
