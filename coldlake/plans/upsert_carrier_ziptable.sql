-- uses: sources/lane_changes
SELECT * FROM bronze_carrier_ziptable ANTI JOIN lane_changes USING (id)
UNION ALL
SELECT taken.* FROM lane_changes AS taken LEFT JOIN bronze_carrier_ziptable USING (id)
