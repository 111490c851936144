SELECT
    warehouse_id, carrier_code_id, shipments, last_ship_date,
    (
        SELECT count(*) FROM src_warehouses_carriers AS link
        WHERE link.warehouse_id = used.warehouse_id AND link.carrier_code_id = used.carrier_code_id
    ) AS links
FROM (
    SELECT
        warehouse_id, carrier_code_id, count(*) AS shipments,
        max(estimated_ship_date) AS last_ship_date
    FROM src_shipments
    WHERE is_deleted IS NOT TRUE AND warehouse_id IS NOT NULL AND carrier_code_id IS NOT NULL
    GROUP BY ALL
) AS used
ANTI JOIN (FROM src_warehouses_carriers WHERE is_active) USING (warehouse_id, carrier_code_id)
