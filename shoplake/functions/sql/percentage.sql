SELECT product_id, warehouse_id, updated_at, round(quantity / nullif(reorder_level, 0) * 100, 2) AS cover_pct
FROM inventory
