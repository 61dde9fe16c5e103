WITH versions AS (
    SELECT DISTINCT ON (product_id, updated_at)
           product_id, updated_at, category_id, try_cast(base_price AS DECIMAL(10, 2)) AS price, cost_price
    FROM products
    WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY arrived_at DESC
), changes AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY product_id ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1
         OR category_id IS DISTINCT FROM lag(category_id) OVER history
         OR price IS DISTINCT FROM lag(price) OVER history
         OR cost_price IS DISTINCT FROM lag(cost_price) OVER history
)
SELECT product_id, (row_number() OVER history)::INT AS period_no, category_id, price, cost_price,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY updated_at)
