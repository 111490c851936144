SELECT COLUMNS(*)::VARCHAR
FROM (
    SELECT * FROM src_carrier_ziptable
    WHERE id > 0 AND modified_datetime >= TIMESTAMP '2022-09-26'
    ORDER BY id LIMIT 10000
)
