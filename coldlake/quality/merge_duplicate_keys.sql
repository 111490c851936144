SELECT
    *,
    (SELECT count(*) FROM bronze_orders AS held WHERE held.id = batch.id::VARCHAR) AS target_rows,
    batch.id::VARCHAR IN (SELECT id FROM bronze_orders WHERE id IS NOT NULL) AS blocks_merge
FROM (SELECT extract_time, id, count(*) AS copies FROM order_extracts GROUP BY ALL) AS batch
WHERE copies > 1
