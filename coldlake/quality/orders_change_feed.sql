-- uses: sources/incremental_scan
SELECT DISTINCT id, column_name, old_value, new_value
FROM (
    FROM bronze_orders
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
JOIN (
    FROM incremental_scan
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
) USING (id, column_name)
WHERE old_value IS DISTINCT FROM new_value
