WITH audiences AS (
    SELECT product_id, user_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM clickstream
    WHERE action = 'view' AND product_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY product_id, user_id
    QUALIFY size >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
