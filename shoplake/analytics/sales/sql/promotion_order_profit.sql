WITH lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), uses AS (
    SELECT DISTINCT ON (order_id, promotion_id) * FROM order_promotions
    ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), totals AS (
    SELECT order_id,
           (SELECT coalesce(sum(quantity::BIGINT * unit_price), 0)
            FROM lines l WHERE l.order_id = o.order_id) AS earned,
           (SELECT coalesce(sum(quantity::BIGINT * cost_price), 0)
            FROM lines l JOIN catalog USING (product_id) WHERE l.order_id = o.order_id) AS paid,
           (SELECT coalesce(sum(discount_amount), 0) FROM uses u WHERE u.order_id = o.order_id) AS granted
    FROM (SELECT DISTINCT order_id FROM shop_orders) o
)
SELECT promotion_id, promo_code, count(*) AS order_count, sum(earned)::DECIMAL(30, 2) AS revenue,
       sum(paid)::DECIMAL(30, 2) AS cost, sum(granted)::DECIMAL(30, 2) AS discount,
       avg(earned - paid - granted)::DOUBLE AS avg_profit
FROM totals LEFT JOIN uses USING (order_id) LEFT JOIN promotions USING (promotion_id)
GROUP BY promotion_id, promo_code
