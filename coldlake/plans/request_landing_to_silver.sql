-- uses: plans/refreshed_bronze
SELECT
    string_split(path, '/')[7] AS customer_id,
    string_split(path, '/')[9] AS request_type,
    count(DISTINCT path) AS files,
    count(*) AS bronze_rows,
    count(*) FILTER (is_new) AS new_bronze_rows,
    sum(options)::BIGINT AS silver_rows,
    sum(if(is_new, options, 0))::BIGINT AS new_silver_rows
FROM refreshed_bronze
GROUP BY ALL
