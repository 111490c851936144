-- uses: operators/requests
WITH ids AS (
    SELECT
        input_file_name,
        [item ->> 'order_id' FOR item IN coalesce(options, [])] AS answered,
        CASE WHEN json_valid(orders_requested) THEN
            CASE
                WHEN json_type(orders_requested) = 'OBJECT' THEN [orders_requested ->> 'order_id']
                WHEN json_type(orders_requested, '$[*]') <@ ['OBJECT', 'NULL']
                    THEN orders_requested ->> '$[*].order_id'
            END
        END AS asked
    FROM requests
)
SELECT DISTINCT
    input_file_name, order_id,
    coalesce(order_id IN (SELECT unnest(answered) FROM ids), false) AS answered_elsewhere
FROM (
    SELECT
        input_file_name,
        unnest([id FOR id IN asked IF NOT list_contains(answered, id)]) AS order_id
    FROM ids
)
