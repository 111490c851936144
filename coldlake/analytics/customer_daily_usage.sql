-- uses: operators/requests
SELECT
    customer_id, requested_at::DATE AS request_day, name AS customer_name,
    count(*) AS requests,
    count(async_origin) AS async_requests,
    coalesce(sum(len(options)), 0)::BIGINT AS recommendations,
    list_unique(flatten(list([item ->> 'order_id' FOR item IN options])))::BIGINT AS distinct_orders
FROM requests LEFT JOIN src_customers ON customer_id = id::VARCHAR
GROUP BY customer_id, request_day, customer_name
