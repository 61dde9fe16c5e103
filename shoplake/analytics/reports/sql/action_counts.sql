SELECT product_id,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'purchase') AS purchases
FROM clickstream
WHERE user_id IS NOT NULL
GROUP BY product_id
