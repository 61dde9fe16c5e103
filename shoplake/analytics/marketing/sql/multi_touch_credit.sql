WITH conversions AS (
    SELECT DISTINCT user_id, timestamp AS converted_at FROM clickstream WHERE action = 'purchase'
), assigned AS (
    SELECT t.user_id, t.timestamp, t.channel_id, min(c.converted_at) AS converted_at
    FROM (SELECT DISTINCT user_id, timestamp, channel_id FROM clickstream WHERE channel_id IS NOT NULL) t
    JOIN conversions c
      ON c.user_id = t.user_id AND c.converted_at BETWEEN t.timestamp AND t.timestamp + INTERVAL 30 DAY
    GROUP BY t.user_id, t.timestamp, t.channel_id
), shares AS (
    SELECT channel_id, 1 / count(*) OVER sale AS even_share, weight / sum(weight) OVER sale AS recent_share
    FROM (SELECT *, pow(0.5, (epoch_us(converted_at) - epoch_us(timestamp)) / 86400e6 / 7) AS weight FROM assigned)
    WINDOW sale AS (PARTITION BY user_id, converted_at)
)
SELECT channel_id, count(*) AS touches, sum(even_share) AS linear_credit, sum(recent_share) AS decay_credit
FROM shares
GROUP BY channel_id
