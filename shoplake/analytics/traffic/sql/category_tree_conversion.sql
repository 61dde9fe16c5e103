WITH RECURSIVE catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), subtrees(root, member) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT root, category_id FROM subtrees JOIN categories ON parent_id = member
), placed AS (
    SELECT category_id AS member, action FROM clickstream JOIN catalog USING (product_id) WHERE user_id IS NOT NULL
)
SELECT category_id, category_name, count(DISTINCT member) AS subtree_size,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'purchase') AS purchases,
       purchases / nullif(views, 0) * 100 AS conversion_rate
FROM categories JOIN subtrees ON root = category_id LEFT JOIN placed USING (member)
GROUP BY category_id, category_name
