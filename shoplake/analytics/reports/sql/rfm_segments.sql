SELECT user_id,
       (DATE '2026-07-01' - max(order_date)::DATE)::INT AS recency,
       count(*) AS frequency,
       sum(total_amount)::DECIMAL(20, 2) AS monetary,
       CASE WHEN frequency > 5 AND monetary > 1000 THEN 'VIP'
            WHEN frequency > 2 THEN 'Loyal'
            ELSE 'Standard' END AS customer_segment
FROM shop_orders
GROUP BY user_id
