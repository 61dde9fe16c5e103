WITH catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), stock AS (
    SELECT DISTINCT ON (product_id, warehouse_id) * FROM inventory
    ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), totals AS (
    SELECT product_id, cost_price,
           (SELECT coalesce(sum(quantity), 0) FROM stock s
            WHERE s.product_id = p.product_id AND quantity > 0)::BIGINT AS stock_units,
           (SELECT coalesce(sum(quantity), 0) FROM lines l JOIN current_orders USING (order_id)
            WHERE l.product_id = p.product_id AND quantity > 0
              AND order_date::DATE BETWEEN DATE '2026-04-02' AND DATE '2026-06-30')::BIGINT AS units_sold
    FROM catalog p
    WHERE product_id IS NOT NULL
)
SELECT product_id, stock_units, (stock_units * cost_price)::DECIMAL(30, 2) AS stock_value, units_sold,
       stock_units * 90 / nullif(units_sold, 0) AS days_on_hand,
       CASE WHEN stock_units = 0 THEN 'Out of stock'
            WHEN units_sold = 0 OR days_on_hand > 100 THEN 'Slow-moving'
            ELSE 'Healthy' END AS status
FROM totals
