WITH lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), catalog AS (
    SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), earned AS (
    SELECT category_id, product_id, product_name, sum(quantity)::BIGINT AS units,
           sum(quantity::BIGINT * unit_price)::DECIMAL(30, 2) AS revenue,
           sum(quantity::BIGINT * (unit_price - cost_price))::DECIMAL(30, 2) AS profit
    FROM lines JOIN catalog USING (product_id)
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND cost_price IS NOT NULL
    GROUP BY category_id, product_id, product_name
)
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY profit DESC, product_id))::INT AS place,
       product_id, product_name, units, revenue, profit
FROM earned
QUALIFY place <= 5
