WITH counts AS (
    FROM inventory WHERE updated_at IS NOT NULL AND quantity IS NOT NULL
), levels AS (
    SELECT m.product_id, moment, arg_max(quantity, (updated_at, arrived_at)) AS level
    FROM (SELECT DISTINCT product_id, updated_at AS moment FROM counts) m
    JOIN counts c ON m.product_id = c.product_id AND updated_at <= moment
    GROUP BY m.product_id, moment, warehouse_id
), turns AS (
    SELECT product_id, moment, max(level) <= 0 AS is_out FROM levels GROUP BY product_id, moment
    QUALIFY is_out IS DISTINCT FROM lag(is_out) OVER (PARTITION BY product_id ORDER BY moment)
), periods AS (
    SELECT product_id, moment AS out_from, lead(moment) OVER (PARTITION BY product_id ORDER BY moment) AS out_until
    FROM turns QUALIFY is_out
)
SELECT p.product_id, out_from, out_until, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'add_to_cart') AS carts, count(*) FILTER (action = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (action IN ('view', 'add_to_cart', 'purchase')) AS shoppers
FROM periods p LEFT JOIN clickstream e
    ON p.product_id = e.product_id AND timestamp >= out_from AND timestamp < coalesce(out_until, 'infinity')
GROUP BY ALL
