WITH current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), customers AS (
    SELECT user_id, (DATE '2026-07-01' - max(order_date)::DATE)::INT AS recency, count(*) AS frequency,
           coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS monetary
    FROM current_orders
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
