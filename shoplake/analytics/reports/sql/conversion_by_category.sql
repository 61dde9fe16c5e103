SELECT category_id,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'purchase') AS purchases,
       round(purchases / nullif(views, 0) * 100, 2) AS cvr_pct
FROM clickstream JOIN products USING (product_id)
WHERE user_id IS NOT NULL
GROUP BY category_id
