WITH versions AS (
    SELECT DISTINCT ON (product_id, updated_at) * FROM products WHERE updated_at IS NOT NULL ORDER BY arrived_at DESC
)
SELECT category_id,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'purchase') AS purchases,
       coalesce(sum(try_cast(base_price AS DECIMAL(10, 2))) FILTER (action = 'purchase'), 0)::DECIMAL(20, 2)
           AS purchase_value,
       purchases / nullif(views, 0) * 100 AS conversion_rate
FROM clickstream e ASOF JOIN versions v ON e.product_id = v.product_id AND e.timestamp >= v.updated_at
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY category_id
