WITH current_users AS (
    SELECT DISTINCT ON (user_id) * FROM shop_users ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), ordering AS (
    SELECT user_id, count(*) AS orders, sum(total_amount) AS spent, max(order_date) AS last_order_at
    FROM current_orders GROUP BY user_id
), browsing AS (
    SELECT user_id, count(*) AS clicks, count(DISTINCT session_id) AS visits, max(timestamp) AS last_seen_at
    FROM clickstream GROUP BY user_id
), favorites AS (
    SELECT user_id, category_id AS top_category_id
    FROM clickstream JOIN catalog USING (product_id)
    WHERE action = 'view' AND category_id IS NOT NULL
    GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT user_id, region, signup_date, coalesce(orders, 0) AS order_count, coalesce(spent, 0)::DECIMAL(20, 2) AS revenue,
       last_order_at, coalesce(clicks, 0) AS events, coalesce(visits, 0) AS sessions, last_seen_at, top_category_id
FROM current_users
LEFT JOIN ordering USING (user_id)
LEFT JOIN browsing USING (user_id)
LEFT JOIN favorites USING (user_id)
