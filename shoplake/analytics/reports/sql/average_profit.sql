SELECT product_id, avg(try_cast(base_price AS DECIMAL(10, 2)) - cost_price)::DOUBLE AS avg_profit
FROM products
WHERE product_id IS NOT NULL
GROUP BY product_id
