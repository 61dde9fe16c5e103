WITH histories AS (
    SELECT DISTINCT ON (order_id) order_date, lower(trim(order_status)) AS status,
           min(updated_at) FILTER (status = 'shipped') OVER (PARTITION BY order_id) AS shipped_at,
           min(updated_at) FILTER (status = 'delivered') OVER (PARTITION BY order_id) AS delivered_at
    FROM shop_orders
    ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       count(*) FILTER (status = 'delivered') AS delivered,
       count(*) FILTER (status = 'returned') AS returned,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       avg(epoch(shipped_at - order_date)) / 3600 AS hours_until_shipped,
       avg(epoch(delivered_at - order_date)) / 3600 AS hours_until_delivered
FROM histories
WHERE order_date IS NOT NULL
GROUP BY order_month
