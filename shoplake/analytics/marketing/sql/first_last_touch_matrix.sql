WITH conversions AS (
    SELECT user_id, min(timestamp) AS converted_at
    FROM clickstream
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND action = 'purchase'
    GROUP BY user_id
), journeys AS (
    SELECT first(e.channel_id ORDER BY e.timestamp, e.channel_id) AS first_touch,
           last(e.channel_id ORDER BY e.timestamp, e.channel_id) AS last_touch,
           (epoch_us(c.converted_at) - epoch_us(min(e.timestamp))) / 3600e6 AS hours
    FROM conversions c
    LEFT JOIN clickstream e ON e.user_id = c.user_id AND e.channel_id IS NOT NULL AND e.timestamp <= c.converted_at
    GROUP BY c.user_id, c.converted_at
)
SELECT first_touch, last_touch, count(*) AS buyers, avg(hours) AS avg_hours
FROM journeys
GROUP BY first_touch, last_touch
