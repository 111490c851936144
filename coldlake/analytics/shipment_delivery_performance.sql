WITH readable AS (
    SELECT
        carrier_service_code_id, estimated_ship_date, estimated_delivery_date,
        regexp_extract(
            COLUMNS(['shipped_dttm', 'delivered_dttm']),
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d$'
        )
    FROM src_shipments
    WHERE is_deleted IS NOT TRUE
), timed AS (
    SELECT
        *,
        epoch_us(TRY_CAST(shipped_dttm AS TIMESTAMPTZ)) AS left_at,
        epoch_us(TRY_CAST(delivered_dttm AS TIMESTAMPTZ)) AS arrived_at,
        CASE WHEN arrived_at IS NOT NULL THEN split_part(delivered_dttm, 'T', 1)::DATE END
            AS arrived
    FROM readable
)
SELECT
    carrier_service_code_id, date_trunc('week', estimated_ship_date)::DATE AS week_start,
    count(*) AS shipments,
    count(arrived) AS delivered,
    count(*) FILTER (arrived <= estimated_delivery_date) AS on_time,
    count(*) FILTER (arrived > estimated_delivery_date) AS late,
    avg(arrived_at - left_at) / 3600e6 AS mean_transit_hours
FROM timed
GROUP BY ALL
