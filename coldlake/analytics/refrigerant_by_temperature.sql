-- uses: operators/silver
SELECT
    box_sku,
    carrier_time_in_transit::INTEGER AS transit_days,
    (floor(max_temp_f::DOUBLE / 10) * 10)::INTEGER AS temp_band,
    count(*) AS recommendations,
    avg(refrigerant::DOUBLE) AS mean_refrigerant,
    median(refrigerant::DOUBLE) AS median_refrigerant,
    max(refrigerant::DOUBLE) AS max_refrigerant
FROM silver
WHERE option_rank = '1'
    AND regexp_full_match(carrier_time_in_transit, '\d{1,9}')
    AND regexp_full_match(COLUMNS(['max_temp_f', 'refrigerant']), '-?\d{1,9}(\.\d+)?')
GROUP BY ALL
