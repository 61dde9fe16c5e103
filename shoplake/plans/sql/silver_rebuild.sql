WITH counted(table_name, bronze_rows, silver_rows, nulled_values) AS (
    SELECT 'products', count(*), count(product_id),
           count(base_price) FILTER (product_id IS NOT NULL AND try_cast(base_price AS DECIMAL(10, 2)) IS NULL)
           + count(weight) FILTER (product_id IS NOT NULL AND try_cast(weight AS DOUBLE) IS NULL)
    FROM products
    UNION ALL SELECT 'clickstream', count(*), count(user_id), 0 FROM clickstream
    UNION ALL SELECT 'shop_orders', count(*), count(*), 0 FROM shop_orders
    UNION ALL SELECT 'shop_users', count(*), count(*), 0 FROM shop_users
    UNION ALL SELECT 'categories', count(*), count(*), 0 FROM categories
    UNION ALL SELECT 'order_items', count(*), count(*), 0 FROM order_items
)
SELECT table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS dropped_rows, nulled_values FROM counted
