WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), uses AS (
    SELECT DISTINCT ON (order_id, promotion_id) * FROM order_promotions
    ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), sold AS (
    SELECT order_id, count(*) AS line_count, sum(quantity::BIGINT * unit_price) AS amount
    FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
), ledger AS (
    SELECT order_id, arrived_at IS NOT NULL AS has_order, line_count, total_amount,
           coalesce(amount, 0)::DECIMAL(30, 2) AS line_amount,
           coalesce(granted, 0)::DECIMAL(20, 2) AS discount,
           (total_amount - line_amount + discount)::DECIMAL(30, 2) AS difference
    FROM current_orders
    FULL JOIN sold USING (order_id)
    LEFT JOIN (SELECT order_id, sum(discount_amount) AS granted FROM uses GROUP BY order_id) USING (order_id)
)
SELECT order_id,
       CASE WHEN NOT has_order THEN 'no_order'
            WHEN line_count IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN difference <> 0 THEN 'mismatch' END AS finding,
       total_amount, line_amount, discount, difference
FROM ledger
WHERE finding IS NOT NULL
