SELECT DISTINCT user_id,
       first_value(channel_id) OVER (PARTITION BY user_id ORDER BY timestamp NULLS FIRST, channel_id) AS first_touch,
       channel_id AS last_touch
FROM clickstream
WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
