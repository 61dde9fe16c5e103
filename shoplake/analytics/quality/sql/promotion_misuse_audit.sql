WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), granted AS (
    SELECT DISTINCT ON (order_id, promotion_id) * FROM order_promotions
    ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
)
SELECT promotion_id,
       CASE WHEN p.arrived_at IS NULL THEN 'unknown_promotion'
            WHEN order_date IS NULL THEN 'no_order_date'
            WHEN order_date::DATE < start_date THEN 'before_start'
            WHEN order_date::DATE > end_date THEN 'after_end' END AS finding,
       count(*) AS uses, coalesce(sum(discount_amount), 0)::DECIMAL(20, 2) AS discount
FROM granted LEFT JOIN current_orders USING (order_id) LEFT JOIN promotions p USING (promotion_id)
WHERE finding IS NOT NULL
GROUP BY promotion_id, finding
