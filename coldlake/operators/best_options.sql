-- uses: operators/silver
-- First-ranked options that have an order and a time.
SELECT * FROM silver WHERE option_rank = '1' AND order_id IS NOT NULL AND "timestamp" IS NOT NULL
