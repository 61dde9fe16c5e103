SELECT CASE WHEN price < 500 THEN 'Discounted' ELSE 'Normal' END AS is_promo,
       avg(price - cost_price)::DOUBLE AS avg_profit
FROM (SELECT *, try_cast(base_price AS DECIMAL(10, 2)) AS price FROM products)
WHERE product_id IS NOT NULL
GROUP BY is_promo
