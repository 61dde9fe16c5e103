WITH lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM order_items ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
), earners AS (
    SELECT product_id, sum(quantity::BIGINT * unit_price)::DECIMAL(30, 2) AS revenue
    FROM lines WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS reached, sum(revenue) OVER () AS total
    FROM earners
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, place, revenue, reached::DOUBLE / total::DOUBLE * 100 AS cumulative_pct,
       CASE WHEN (reached - revenue) * 100 < total * 80 THEN 'A'
            WHEN (reached - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
