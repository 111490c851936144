-- uses: operators/requests
SELECT
    input_file_name, item ->> 'order_id' AS order_id, item ->> 'option_rank' AS option_rank,
    NULL::VARCHAR AS line_haul_code, item ->> 'carbon_grams' AS carbon_grams
FROM (SELECT input_file_name, unnest(options) AS item FROM requests)
