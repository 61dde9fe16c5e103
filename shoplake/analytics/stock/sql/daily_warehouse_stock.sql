WITH calendar AS (
    SELECT warehouse_id,
           unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS stock_date
    FROM warehouses
), levels AS (
    SELECT DISTINCT ON (c.warehouse_id, stock_date, product_id) c.warehouse_id, stock_date, quantity
    FROM calendar c
    LEFT JOIN inventory i ON i.warehouse_id = c.warehouse_id AND updated_at::DATE <= stock_date AND quantity IS NOT NULL
    ORDER BY updated_at DESC, arrived_at DESC
)
SELECT warehouse_id, stock_date, count(quantity) AS products,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units,
       count(*) FILTER (quantity <= 0) AS out_of_stock
FROM levels
GROUP BY warehouse_id, stock_date
