WITH loadable AS (SELECT COLUMNS(*)::VARCHAR FROM src_orders WHERE id > 0)
SELECT * FROM bronze_orders ANTI JOIN loadable USING (id)
UNION ALL
SELECT loadable.* FROM loadable LEFT JOIN bronze_orders USING (id)
