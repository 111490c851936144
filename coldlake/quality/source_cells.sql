-- The rows of both upserted source tables, each as a list of texts.
SELECT
    'orders' AS table_name, id AS number, id::VARCHAR AS key, modified_datetime AS modified,
    [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
FROM src_orders
UNION ALL
SELECT 'carrier_ziptable', id, id::VARCHAR, modified_datetime, [UNPACK(COLUMNS(*)::VARCHAR)]
FROM src_carrier_ziptable
