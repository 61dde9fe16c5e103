SELECT * FROM order_items WHERE updated_at > TIMESTAMP '2026-06-01'
