-- uses: operators/requests
SELECT
    processed_time,
    count(DISTINCT input_file_name) AS files,
    count(*) AS bronze_rows,
    coalesce(sum(len(options)), 0)::BIGINT AS silver_rows,
    count(*) - count(requested_at) AS untimed_rows,
    count(*) FILTER (requested_at < processed_time - INTERVAL 24 HOUR) AS late_rows,
    lag(processed_time) OVER (ORDER BY processed_time) AS previous_run
FROM requests
GROUP BY processed_time
