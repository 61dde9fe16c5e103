SELECT grouping(device, region, channel_id)::INT AS rolled_up, device, region, channel_id,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'add_to_cart') AS carts,
       count(*) FILTER (action = 'purchase') AS purchases,
       purchases / nullif(views, 0) * 100 AS conversion_rate
FROM clickstream
WHERE user_id IS NOT NULL
GROUP BY CUBE (device, region, channel_id)
HAVING count(*) > 0
