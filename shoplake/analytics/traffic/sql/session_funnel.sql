WITH with_view AS (
    SELECT *, min(timestamp) FILTER (action = 'view') OVER (PARTITION BY session_id) AS viewed_at
    FROM clickstream
    WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
), with_cart AS (
    SELECT *, min(timestamp) FILTER (action = 'add_to_cart' AND timestamp >= viewed_at)
                  OVER (PARTITION BY session_id) AS carted_at
    FROM with_view
), visits AS (
    SELECT first(channel_id ORDER BY timestamp, channel_id) FILTER (channel_id IS NOT NULL) AS entry,
           viewed_at, carted_at, bool_or(action = 'purchase' AND timestamp >= carted_at) AS bought
    FROM with_cart
    GROUP BY session_id, viewed_at, carted_at
)
SELECT entry AS channel_id, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought) AS purchased, purchased / nullif(viewed, 0) * 100 AS completion_pct
FROM visits
GROUP BY entry
