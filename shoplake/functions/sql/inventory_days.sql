-- DuckDB divides decimals as doubles, so the ratio is kept to 15 places as a whole number instead.
WITH cents AS (
    SELECT product_id,
           (try_cast(base_price AS DECIMAL(10, 2)) * 100)::HUGEINT AS price,
           nullif(5 * (cost_price * 100)::HUGEINT, 0) AS cost,
           (2 * abs(price) * 1000000000000000 + abs(cost)) // (2 * abs(cost)) AS ratio
    FROM products
)
SELECT product_id, (sign(price * cost) * ((ratio * 365 + 500000000000000) // 1000000000000000))::BIGINT AS days
FROM cents
