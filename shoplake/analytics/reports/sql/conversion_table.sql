SELECT category_id,
       count(*) FILTER (action = 'view') AS total_views,
       count(*) FILTER (action = 'purchase') AS total_purchases,
       total_purchases / nullif(total_views, 0) * 100 AS conversion_rate
FROM clickstream JOIN products USING (product_id)
WHERE user_id IS NOT NULL
GROUP BY category_id
