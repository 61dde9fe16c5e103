SELECT user_id, count(session_id) AS frequency, count(*) * 100 AS monetary,
       CASE WHEN frequency > 3 THEN 'VIP' ELSE 'Standard' END AS segment
FROM clickstream
WHERE user_id IS NOT NULL AND action = 'purchase'
GROUP BY user_id
