WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), sales AS (
    SELECT category_id, order_date::DATE AS day, quantity
    FROM lines JOIN current_orders USING (order_id) LEFT JOIN catalog USING (product_id)
    WHERE quantity > 0
), periods AS (
    SELECT *, (coalesce(end_date, DATE '2026-06-30') - start_date + 1)::INT AS days FROM promotions
)
SELECT promotion_id, days,
       coalesce(sum(quantity) FILTER (day >= start_date AND day < start_date + days), 0)::BIGINT AS units_during,
       coalesce(sum(quantity) FILTER (day < start_date AND day >= start_date - days), 0)::BIGINT AS units_before,
       (units_during - units_before) / nullif(units_before, 0) * 100 AS lift_pct
FROM periods p LEFT JOIN sales s ON p.category_id IS NULL OR p.category_id = s.category_id
WHERE days > 0
GROUP BY promotion_id, days
