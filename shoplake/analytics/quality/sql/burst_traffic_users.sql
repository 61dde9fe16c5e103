WITH loads AS (
    SELECT user_id, timestamp,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE 59999999 PRECEDING) AS in_minute
    FROM clickstream
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT user_id, count(*) AS events, max(in_minute) AS peak_events,
       first(timestamp ORDER BY in_minute DESC, timestamp) AS peak_at, peak_events >= 30 AS is_burst
FROM loads
GROUP BY user_id
