SELECT reference, missing_id, count(*) AS child_rows, min(id) AS first_child_id
FROM (
    SELECT 'src_orders.customer_id' AS reference, customer_id AS missing_id, id
    FROM src_orders WHERE customer_id NOT IN (SELECT id FROM src_customers)
    UNION ALL
    SELECT 'src_shipments.customer_id', customer_id, id
    FROM src_shipments WHERE customer_id NOT IN (SELECT id FROM src_customers)
    UNION ALL
    SELECT 'src_orders.integration_id', integration_id, id
    FROM src_orders WHERE integration_id NOT IN (SELECT id FROM src_integrations)
    UNION ALL
    SELECT 'src_orders.reship_of_id', reship_of_id, id
    FROM src_orders WHERE reship_of_id NOT IN (SELECT id FROM src_orders)
    UNION ALL
    SELECT 'src_shipments.order_id', order_id, id
    FROM src_shipments WHERE order_id NOT IN (SELECT id FROM src_orders)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
