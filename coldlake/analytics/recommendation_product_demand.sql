-- uses: operators/best_options
WITH chosen AS (
    SELECT customer_id, order_id, warehouse_code, estimated_ship_date, products
    FROM best_options
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_id
        ORDER BY "timestamp" DESC, warehouse_code DESC NULLS LAST,
            estimated_ship_date DESC NULLS LAST, products DESC NULLS LAST
    ) = 1
), items AS (
    SELECT
        *,
        unnest(CASE WHEN json_valid(products) THEN
            CASE
                WHEN json_type(products) = 'OBJECT' THEN [products::JSON]
                WHEN json_type(products, '$[*]') <@ ['OBJECT', 'NULL']
                    THEN json_extract(products, '$[*]')
            END
        END) AS item
    FROM chosen
)
SELECT
    warehouse_code, estimated_ship_date, item ->> 'sku' AS sku,
    count(DISTINCT [customer_id, order_id]) AS order_count,
    sum((item ->> 'quantity')::BIGINT)::BIGINT AS units
FROM items
WHERE sku IS NOT NULL AND regexp_full_match(item ->> 'quantity', '\d{1,9}')
GROUP BY ALL
