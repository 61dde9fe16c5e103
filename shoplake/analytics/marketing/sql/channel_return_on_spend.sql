WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), acquisitions AS (
    SELECT DISTINCT ON (user_id) user_id, channel_id
    FROM clickstream
    WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
    ORDER BY timestamp NULLS FIRST, channel_id
), totals AS (
    SELECT c.*,
           (SELECT count(DISTINCT session_id) FROM clickstream e WHERE e.channel_id = c.channel_id) AS visits,
           (SELECT count(*) FROM acquisitions a WHERE a.channel_id = c.channel_id) AS acquired_users,
           (SELECT coalesce(sum(total_amount), 0)
            FROM acquisitions a JOIN current_orders USING (user_id)
            WHERE a.channel_id = c.channel_id)::DECIMAL(20, 2) AS revenue
    FROM marketing_channels c
)
SELECT channel_id, channel_name, visits, (visits * cost_per_visit)::DECIMAL(30, 2) AS spend, acquired_users, revenue,
       revenue::DOUBLE / nullif(spend, 0)::DOUBLE AS return_on_spend
FROM totals
