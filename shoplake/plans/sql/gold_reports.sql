WITH events AS (
    SELECT * FROM clickstream WHERE user_id IS NOT NULL
), catalog AS (
    -- DuckDB divides decimals as doubles, so the ratio is kept to 15 places as a whole number instead.
    SELECT product_id, category_id, cost_price, try_cast(base_price AS DECIMAL(10, 2)) AS price,
           nullif(5 * (cost_price * 100)::HUGEINT, 0) AS cost,
           (2 * abs(price * 100)::HUGEINT * 1000000000000000 + abs(cost)) // (2 * abs(cost)) AS ratio,
           sign(price) * sign(cost) * ((ratio * 365 + 500000000000000) // 1000000000000000) AS dsi
    FROM products
    WHERE product_id IS NOT NULL
)
SELECT 'conversion' AS report, category_id AS id, NULL::VARCHAR AS label,
       round(count(*) FILTER (action = 'purchase') / nullif(count(*) FILTER (action = 'view'), 0) * 100, 2) AS amount
FROM events JOIN catalog USING (product_id) GROUP BY category_id
UNION ALL
SELECT 'segments', user_id, CASE WHEN count(session_id) > 3 THEN 'VIP' ELSE 'Standard' END, count(*) * 100
FROM events WHERE action = 'purchase' GROUP BY user_id
UNION ALL
SELECT 'promotion', NULL, CASE WHEN price < 500 THEN 'Discounted' ELSE 'Normal' END AS band, avg(price - cost_price)
FROM catalog GROUP BY band
UNION ALL
SELECT 'inventory', product_id, CASE WHEN dsi > 100 THEN 'Slow-moving' ELSE 'Healthy' END, dsi::DOUBLE FROM catalog
UNION ALL
SELECT DISTINCT 'attribution', user_id,
       first_value(channel_id) OVER (PARTITION BY user_id ORDER BY timestamp NULLS FIRST, channel_id)
       || '>' || channel_id,
       NULL
FROM events WHERE channel_id IS NOT NULL
