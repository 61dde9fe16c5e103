WITH arrivals AS (
    SELECT 'products' AS table_name, arrived_at::DATE AS arrival_date, updated_at FROM products
    UNION ALL SELECT 'shop_users', arrived_at::DATE, updated_at FROM shop_users
    UNION ALL SELECT 'shop_orders', arrived_at::DATE, updated_at FROM shop_orders
    UNION ALL SELECT 'order_items', arrived_at::DATE, updated_at FROM order_items
    UNION ALL SELECT 'order_promotions', arrived_at::DATE, updated_at FROM order_promotions
    UNION ALL SELECT 'inventory', arrived_at::DATE, updated_at FROM inventory
), marked AS (
    SELECT *, greatest(max(updated_at) OVER earlier_days, TIMESTAMP '1900-01-01') AS mark
    FROM arrivals
    WINDOW earlier_days AS (
        PARTITION BY table_name ORDER BY arrival_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT table_name, arrival_date, mark, count(*) AS arrived_rows,
       count(*) FILTER (updated_at > mark) AS loaded_rows,
       count(*) FILTER (updated_at <= mark) AS late_rows,
       count(*) FILTER (updated_at IS NULL) AS undated_rows
FROM marked
GROUP BY table_name, arrival_date, mark
