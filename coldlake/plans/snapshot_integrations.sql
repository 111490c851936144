SELECT COLUMNS(*)::VARCHAR
FROM (
    SELECT
        id, name, coalesce(required_fields, '') AS required_fields, added_datetime,
        modified_datetime
    FROM src_integrations
)
