SELECT product_id, try_cast(base_price AS DECIMAL(10, 2)) AS base_price, cost_price,
       try_cast(weight AS DOUBLE) AS weight
FROM products
