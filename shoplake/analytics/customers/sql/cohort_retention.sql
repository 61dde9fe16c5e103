WITH current_users AS (
    SELECT DISTINCT ON (user_id) * FROM shop_users ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), current_orders AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), members AS (
    SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM current_users
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INT AS month_no, cohort_users,
       count(DISTINCT user_id) AS buyers,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
       buyers / cohort_users * 100 AS retention_pct
FROM members JOIN current_orders USING (user_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, month_no, cohort_users
