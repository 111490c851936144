-- uses: operators/best_options
SELECT
    customer_id, order_id, changed_at,
    lag(changed_at) OVER in_turn AS previous_at,
    lag(new_service) OVER in_turn AS old_service,
    new_service
FROM (
    SELECT
        customer_id, order_id, "timestamp" AS changed_at, max(carrier_service_code) AS new_service
    FROM best_options
    WHERE carrier_service_code IS NOT NULL
    GROUP BY ALL
)
WINDOW in_turn AS (PARTITION BY customer_id, order_id ORDER BY changed_at)
QUALIFY old_service <> new_service
