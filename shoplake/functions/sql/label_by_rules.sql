SELECT product_id, warehouse_id, updated_at,
       CASE WHEN quantity <= 0 THEN 'empty'
            WHEN quantity <= reorder_level THEN 'low'
            WHEN quantity > reorder_level THEN 'ample'
            ELSE 'unknown' END AS supply
FROM inventory
