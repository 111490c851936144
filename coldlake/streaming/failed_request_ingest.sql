-- uses: sources/landed_lines
SELECT
    path AS input_file_name,
    record ->> 'env' AS env,
    record ->> 'requestTime' AS requestTime,
    record ->> 'customerId' AS customerId,
    record ->> 'statusCode' AS statusCode,
    record ->> 'requestBody' AS requestBody,
    record ->> 'retryAfter' AS retryAfter,
    record ->> '$.error.type' AS error_type,
    record ->> '$.error.message' AS error_message
FROM landed_lines
WHERE feed = 'failed_requests'
