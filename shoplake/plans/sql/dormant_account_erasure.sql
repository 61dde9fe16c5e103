WITH dormant AS (
    SELECT user_id FROM shop_users
    EXCEPT SELECT user_id FROM shop_users WHERE signup_date >= DATE '2026-04-01'
    EXCEPT SELECT user_id FROM shop_orders WHERE order_date >= TIMESTAMP '2026-04-01'
    EXCEPT SELECT user_id FROM clickstream WHERE timestamp >= TIMESTAMP '2026-04-01'
), sessions AS (
    SELECT session_id FROM clickstream SEMI JOIN dormant USING (user_id)
), fates AS (
    SELECT 'shop_users' AS table_name, true AS in_silver, user_id NOT IN (FROM dormant) AS stays, user_id
    FROM shop_users
    UNION ALL
    SELECT 'shop_orders', true, true, CASE WHEN user_id NOT IN (FROM dormant) THEN user_id END FROM shop_orders
    UNION ALL
    SELECT 'clickstream', user_id IS NOT NULL,
           if(user_id IS NULL, (session_id IN (FROM sessions)) IS NOT TRUE, user_id NOT IN (FROM dormant)), user_id
    FROM clickstream
), places AS (
    SELECT unnest(['bronze', 'silver']) AS layer, table_name
    FROM (VALUES ('shop_users'), ('shop_orders'), ('clickstream')) AS names(table_name)
)
SELECT layer, p.table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(*) FILTER (stays AND user_id IS NULL) AS anonymous_rows, count(DISTINCT user_id) FILTER (stays) AS users
FROM places p LEFT JOIN fates f ON p.table_name = f.table_name AND (layer = 'bronze' OR in_silver)
GROUP BY ALL
