WITH placed AS (
    SELECT *, CASE WHEN channel_id IS NOT NULL
                   THEN {'at': coalesce(timestamp, '-infinity'), 'channel': channel_id} END AS touch
    FROM clickstream
    WHERE user_id IS NOT NULL
)
SELECT DISTINCT user_id,
       (min(touch) OVER so_far).channel AS first_touch,
       coalesce(channel_id, (max(touch) OVER so_far).channel) AS last_touch
FROM placed
WINDOW so_far AS (PARTITION BY user_id ORDER BY timestamp NULLS FIRST)
