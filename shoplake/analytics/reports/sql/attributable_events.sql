SELECT timestamp, user_id, product_id, action, channel_id, session_id
FROM clickstream
WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
