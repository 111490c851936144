-- The tables of the loaded schema, and how each is loaded.
SELECT
    name,
    CASE
        WHEN name IN (
            'weather_forecasts', 'ziptable', 'tokens', 'tokens_permissions', 'users_customers',
            'users_tokens'
        ) THEN 'skip'
        WHEN name IN ('orders', 'carrier_ziptable') THEN 'upsert'
        ELSE 'snapshot'
    END AS mode
FROM source_catalog
WHERE schema_id = 5
