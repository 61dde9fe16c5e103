WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), standings AS (
    SELECT user_id, day, coalesce(sum(total_amount), 0) AS spent,
           CASE WHEN count(*) > 5 AND spent > 1000 THEN 'VIP'
                WHEN count(*) > 2 THEN 'Loyal'
                ELSE 'Standard' END AS segment
    FROM current_orders JOIN (VALUES (DATE '2026-04-01'), (DATE '2026-07-01')) days(day) ON order_date < day
    WHERE user_id IS NOT NULL
    GROUP BY user_id, day
)
SELECT coalesce(earlier.segment, 'None') AS from_segment, later.segment AS to_segment, count(*) AS users,
       sum(later.spent - coalesce(earlier.spent, 0))::DECIMAL(20, 2) AS added_revenue
FROM standings later
LEFT JOIN standings earlier ON earlier.user_id = later.user_id AND earlier.day = DATE '2026-04-01'
WHERE later.day = DATE '2026-07-01'
GROUP BY from_segment, to_segment
