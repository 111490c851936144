SELECT COLUMNS(* EXCLUDE (billing_email, internal_notes))::VARCHAR FROM src_customers
