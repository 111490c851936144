SELECT COLUMNS(*)::VARCHAR
FROM src_orders
WHERE id > 0 AND modified_datetime >= TIMESTAMP '2022-09-29'
