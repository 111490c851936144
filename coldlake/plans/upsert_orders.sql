-- uses: sources/incremental_scan
SELECT * FROM bronze_orders ANTI JOIN incremental_scan USING (id)
UNION ALL
SELECT taken.* FROM incremental_scan AS taken LEFT JOIN bronze_orders USING (id)
