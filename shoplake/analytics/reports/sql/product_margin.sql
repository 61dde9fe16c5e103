SELECT product_id, product_name, price AS base_price, cost_price, (price - cost_price)::DECIMAL(11, 2) AS profit
FROM (SELECT *, try_cast(base_price AS DECIMAL(10, 2)) AS price FROM products)
WHERE product_id IS NOT NULL
