SELECT user_id,
       first(channel_id ORDER BY timestamp NULLS FIRST, channel_id) AS first_touch,
       last(channel_id ORDER BY timestamp NULLS FIRST, channel_id) AS last_touch
FROM clickstream
WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
GROUP BY user_id
