WITH checked(link, id, is_known) AS (
    SELECT 'clickstream.user_id', user_id, user_id IN (SELECT user_id FROM shop_users)
    FROM clickstream UNION ALL
    SELECT 'clickstream.product_id', product_id, product_id IN (SELECT product_id FROM products)
    FROM clickstream UNION ALL
    SELECT 'clickstream.channel_id', channel_id, channel_id IN (SELECT channel_id FROM marketing_channels)
    FROM clickstream UNION ALL
    SELECT 'products.category_id', category_id, category_id IN (SELECT category_id FROM categories)
    FROM products UNION ALL
    SELECT 'shop_orders.user_id', user_id, user_id IN (SELECT user_id FROM shop_users)
    FROM shop_orders UNION ALL
    SELECT 'order_items.order_id', order_id, order_id IN (SELECT order_id FROM shop_orders)
    FROM order_items UNION ALL
    SELECT 'order_items.product_id', product_id, product_id IN (SELECT product_id FROM products)
    FROM order_items UNION ALL
    SELECT 'order_promotions.order_id', order_id, order_id IN (SELECT order_id FROM shop_orders)
    FROM order_promotions UNION ALL
    SELECT 'order_promotions.promotion_id', promotion_id, promotion_id IN (SELECT promotion_id FROM promotions)
    FROM order_promotions UNION ALL
    SELECT 'inventory.product_id', product_id, product_id IN (SELECT product_id FROM products)
    FROM inventory UNION ALL
    SELECT 'inventory.warehouse_id', warehouse_id, warehouse_id IN (SELECT warehouse_id FROM warehouses)
    FROM inventory
)
SELECT link, count(*) AS child_rows, count(*) FILTER (id IS NULL) AS null_rows,
       count(id) FILTER (is_known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (is_known IS NOT TRUE) AS orphan_ids
FROM checked
GROUP BY link
