-- uses: operators/silver
SELECT
    *,
    ranked_first / nullif(sum(ranked_first) OVER (PARTITION BY week_start, warehouse_code), 0)
        AS first_share
FROM (
    SELECT
        date_trunc('week', "timestamp")::DATE AS week_start, warehouse_code,
        lower(trim(carrier_code, ' ')) AS carrier, carrier_service_code,
        count(*) AS offered, count(*) FILTER (option_rank = '1') AS ranked_first
    FROM silver
    WHERE "timestamp" IS NOT NULL AND carrier_code IS NOT NULL
    GROUP BY ALL
)
