WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), met AS (
    SELECT DISTINCT user_id, timestamp, channel_id FROM clickstream WHERE channel_id IS NOT NULL
)
SELECT o.order_id, o.user_id, o.total_amount,
       count(t.channel_id) AS touches,
       first(t.channel_id ORDER BY t.timestamp, t.channel_id) AS first_touch,
       last(t.channel_id ORDER BY t.timestamp, t.channel_id) AS last_touch
FROM current_orders o
LEFT JOIN met t ON t.user_id = o.user_id AND t.timestamp BETWEEN o.order_date - INTERVAL 30 DAY AND o.order_date
GROUP BY o.order_id, o.user_id, o.total_amount
