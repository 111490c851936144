-- The transit times that the nightly upsert takes, as text.
SELECT COLUMNS(*)::VARCHAR
FROM src_carrier_ziptable
WHERE id > 0 AND modified_datetime >= TIMESTAMP '2022-09-29'
