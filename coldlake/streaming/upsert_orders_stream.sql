WITH newest AS (
    SELECT COLUMNS(* EXCLUDE (extract_time))::VARCHAR
    FROM (
        SELECT * FROM order_extracts WHERE id > 0
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_time DESC) = 1
    )
)
SELECT * FROM bronze_orders ANTI JOIN newest USING (id)
UNION ALL
SELECT newest.* FROM newest LEFT JOIN bronze_orders USING (id)
