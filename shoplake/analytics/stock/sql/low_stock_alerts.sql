WITH stock AS (
    SELECT DISTINCT ON (product_id, warehouse_id) * FROM inventory
    ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), donors AS (
    SELECT DISTINCT ON (product_id)
           product_id, warehouse_id AS donor_warehouse_id, quantity::BIGINT - reorder_level AS donor_surplus
    FROM stock
    WHERE quantity > reorder_level
    ORDER BY donor_surplus DESC, warehouse_id
)
SELECT product_id, warehouse_id, warehouse_name, quantity, reorder_level,
       reorder_level::BIGINT - quantity AS shortfall, donor_warehouse_id, donor_surplus
FROM stock LEFT JOIN warehouses USING (warehouse_id) LEFT JOIN donors USING (product_id)
WHERE quantity <= reorder_level
