-- uses: plans/request_landing_to_silver
SELECT * FROM request_landing_to_silver
