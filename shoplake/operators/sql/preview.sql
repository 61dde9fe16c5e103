SELECT order_id, user_id, total_amount
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC)
ORDER BY total_amount DESC NULLS LAST, order_id
LIMIT 5
