WITH lists AS (
    SELECT
        id,
        CASE WHEN json_valid(history) THEN
            CASE
                WHEN json_type(history) = 'OBJECT' THEN [history::JSON]
                WHEN json_type(history, '$[*]') <@ ['OBJECT', 'NULL']
                    THEN json_extract(history, '$[*]')
            END
        END AS scans
    FROM (SELECT id, tracking_scan_history AS history FROM src_shipments)
), timed AS (
    SELECT
        *,
        regexp_extract(scan ->> 'time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d$')
            AS written
    FROM (SELECT id, unnest(scans) AS scan, generate_subscripts(scans, 1) AS place FROM lists)
)
SELECT
    id AS shipment_id, place::INTEGER AS scan_number,
    scan ->> 'status' AS scan_status, scan ->> 'facility' AS facility,
    TRY_CAST(written[:-7] AS TIMESTAMP) AS local_time,
    TRY_CAST(written AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS scanned_at
FROM timed
