SELECT user_id, max(order_date) AS last_order_at, count(*) AS frequency,
       sum(total_amount)::DECIMAL(20, 2) AS monetary
FROM shop_orders
GROUP BY user_id
