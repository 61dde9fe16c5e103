WITH costs AS (
    SELECT DISTINCT ON (product_id) product_id, cost_price
    FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), earlier AS (
    SELECT user_id, count(*) AS orders
    FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY updated_at DESC NULLS LAST, arrived_at DESC)
    WHERE order_date < (SELECT min(start_date) FROM promotion_trials)
    GROUP BY user_id
), lines AS (
    SELECT user_id, sold_at::DATE AS day,
           quantity * (unit_price - cost_price)::DECIMAL(24, 2) - coalesce(discount_amount, 0) AS profit
    FROM trial_sales JOIN costs USING (product_id)
    WHERE quantity > 0
), outcomes AS (
    SELECT t.user_id, trial_id, promotion_id, is_holdout, coalesce(sum(profit), 0)::DOUBLE AS profit
    FROM promotion_trials t LEFT JOIN lines l ON t.user_id = l.user_id AND day BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT promotion_id,
       CASE WHEN orders >= 6 THEN 'frequent' WHEN orders >= 3 THEN 'returning' WHEN orders >= 1 THEN 'occasional'
            ELSE 'new' END AS customer_kind,
       count(*) FILTER (NOT is_holdout) AS offered, count(*) FILTER (is_holdout) AS held_out,
       avg(profit) FILTER (NOT is_holdout) - avg(profit) FILTER (is_holdout) AS extra_profit,
       sqrt(var_samp(profit) FILTER (NOT is_holdout) / offered + var_samp(profit) FILTER (is_holdout) / held_out)
           AS standard_error
FROM outcomes LEFT JOIN earlier USING (user_id)
GROUP BY promotion_id, customer_kind
