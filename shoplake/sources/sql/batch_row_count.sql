SELECT count(*) AS row_count FROM order_items WHERE updated_at > TIMESTAMP '2026-06-01'
