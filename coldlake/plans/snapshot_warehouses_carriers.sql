SELECT COLUMNS(*)::VARCHAR FROM src_warehouses_carriers
