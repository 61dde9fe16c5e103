SELECT session_id,
       first(e.user_id ORDER BY timestamp, e.user_id) FILTER (e.user_id IS NOT NULL) AS user_id,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (e.user_id IS NULL) AS anonymous_events,
       count(*) FILTER (action = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       coalesce(sum(stay_duration) FILTER (stay_duration > 0), 0)::BIGINT AS stay_seconds,
       first(url ORDER BY timestamp, url) FILTER (url IS NOT NULL) AS landing_url
FROM clickstream e
WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY session_id
