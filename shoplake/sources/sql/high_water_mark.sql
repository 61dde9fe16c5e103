SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01') AS mark, count(*) AS row_count FROM shop_orders
