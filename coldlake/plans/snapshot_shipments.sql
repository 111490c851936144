SELECT COLUMNS(*)::VARCHAR FROM src_shipments
