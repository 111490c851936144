SELECT
    COLUMNS(* EXCLUDE (
        out_for_delivery_dttm, delivered_dttm, exception_dttm, shipped_dttm, label_created_dttm,
        label_printed_dttm, canceled_dttm
    ))::VARCHAR,
    TRY_CAST(
        regexp_extract(
            COLUMNS('^(?:out_for_delivery|delivered|exception|shipped|label_\w+|canceled)_dttm$'),
            '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)[+-]\d\d:\d\d$',
            1
        ) AS TIMESTAMP
    )::VARCHAR
FROM src_shipments
