-- uses: sources/landed_lines
WITH RECURSIVE found (feed, landed_at, field_path, item) AS (
    SELECT feed, landed_at, NULL::VARCHAR, record
    FROM landed_lines
    WHERE feed NOT IN ('recommendation', 'other')
    UNION ALL
    SELECT feed, landed_at, concat_ws('.', field_path, name), item -> ('$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(item)) AS name FROM found)
), kinds AS (
    SELECT
        *,
        CASE json_type(item)
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'long'
            WHEN 'UBIGINT' THEN 'long'
            ELSE lower(json_type(item))
        END AS kind
    FROM found
)
SELECT
    feed, field_path,
    CASE
        WHEN min(kind) = max(kind) THEN min(kind)
        WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
        ELSE 'string'
    END AS field_type,
    count(*) AS records, min(landed_at) AS first_seen
FROM kinds
WHERE field_path IS NOT NULL AND kind <> 'null'
GROUP BY feed, field_path
