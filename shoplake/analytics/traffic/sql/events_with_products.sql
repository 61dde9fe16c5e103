WITH catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
)
SELECT timestamp, user_id, product_id, action, channel_id, product_name, category_id, category_name, channel_name,
       try_cast(base_price AS DECIMAL(10, 2)) AS price, (price - cost_price)::DECIMAL(11, 2) AS profit
FROM clickstream
LEFT JOIN catalog USING (product_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN marketing_channels USING (channel_id)
WHERE user_id IS NOT NULL
