WITH additions AS (
    SELECT DISTINCT user_id, product_id, timestamp
    FROM clickstream
    WHERE action = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
), outcomes AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM clickstream p
        WHERE p.action = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
          AND p.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 24 HOUR
    ) AS is_abandoned
    FROM additions c
)
SELECT product_id, count(*) AS carts, count(*) FILTER (is_abandoned) AS abandoned,
       count(DISTINCT user_id) FILTER (is_abandoned) AS abandoning_users, abandoned / carts * 100 AS abandoned_pct
FROM outcomes
GROUP BY product_id
