WITH catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
)
SELECT product_id, timestamp, user_id, action, channel_id, session_id, product_name, category_id,
       try_cast(base_price AS DECIMAL(10, 2)) AS base_price
FROM clickstream JOIN catalog USING (product_id)
WHERE user_id IS NOT NULL
