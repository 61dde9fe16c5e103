WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), sales AS (
    SELECT category_id, order_date::DATE AS day, count(DISTINCT order_id) AS orders, sum(quantity) AS quantity,
           sum(quantity::BIGINT * unit_price) AS amount
    FROM lines JOIN current_orders USING (order_id) LEFT JOIN catalog USING (product_id)
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY category_id, day
), calendar AS (
    SELECT category_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales GROUP BY category_id
)
SELECT c.category_id, sale_date, coalesce(orders, 0) AS order_count, coalesce(quantity, 0)::BIGINT AS units,
       coalesce(amount, 0)::DECIMAL(30, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY c.category_id ORDER BY sale_date ROWS 6 PRECEDING))::DECIMAL(30, 2)
           AS revenue_7d
FROM calendar c LEFT JOIN sales s ON s.category_id IS NOT DISTINCT FROM c.category_id AND day = sale_date
