WITH active AS (
    SELECT DISTINCT user_id, timestamp::DATE AS day, min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM clickstream
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
       count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
