-- The rows of both upserted bronze tables, each as a list of texts.
SELECT 'orders' AS table_name, id AS key, [*COLUMNS(*)] AS held FROM bronze_orders
UNION ALL
SELECT 'carrier_ziptable', id, [*COLUMNS(*)] FROM bronze_carrier_ziptable
