WITH orders AS (
    SELECT DISTINCT ON (order_id) order_id, user_id, order_date
    FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), granted AS (
    SELECT order_id, (sum(discount_amount) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT ON (order_id, promotion_id) * FROM order_promotions
          ORDER BY updated_at DESC NULLS LAST, arrived_at DESC)
    GROUP BY order_id
), lines AS (
    SELECT order_item_id, order_id, user_id, order_date, product_id, quantity, coalesce(cents, 0) AS cents,
           coalesce(quantity * unit_price::DECIMAL(24, 2), 0)::DECIMAL(30, 2) AS gross
    FROM (SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC)
    JOIN orders USING (order_id) LEFT JOIN granted USING (order_id)
), weighed AS (
    SELECT *, if(max(gross) OVER (PARTITION BY order_id) > 0, greatest(gross, 0) * 100, 1)::HUGEINT AS weight
    FROM lines
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
           sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far,
           sign(cents) * ((2 * abs(cents) * so_far + whole) // (2 * whole)) AS given
    FROM weighed
), shared AS (
    SELECT *, (given - lag(given, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))::DECIMAL(28, 0) * 0.01
              AS discount
    FROM running
)
SELECT DISTINCT ON (order_item_id)
       order_item_id, order_id, user_id, order_date, s.product_id, category_id, quantity, cost_price, gross,
       discount::DECIMAL(30, 2) AS discount,
       (gross - discount - quantity * cost_price::DECIMAL(24, 2))::DECIMAL(30, 2) AS profit
FROM shared s LEFT JOIN products p ON s.product_id = p.product_id AND updated_at <= order_date
ORDER BY updated_at DESC, arrived_at DESC
