-- uses: operators/silver
WITH lanes AS (
    SELECT * FROM src_carrier_ziptable
    WHERE is_deleted IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY carrier_service_code, origin_postal_code, destination_postal_code
        ORDER BY modified_datetime DESC NULLS LAST, id DESC
    ) = 1
), paired AS (
    SELECT
        carrier_service_code, id,
        time_in_transit - TRY_CAST(regexp_extract(carrier_time_in_transit, '^\d{1,9}$') AS BIGINT)
            AS gained
    FROM silver
    LEFT JOIN lanes USING (carrier_service_code, origin_postal_code, destination_postal_code)
)
SELECT
    carrier_service_code,
    count(*) AS recommendations,
    count(*) - count(id) AS no_lane,
    count(id) - count(gained) AS unknown_days,
    count(*) FILTER (gained > 0) AS now_slower,
    count(*) FILTER (gained < 0) AS now_faster,
    count(*) FILTER (gained = 0) AS same_days
FROM paired
GROUP BY ALL
