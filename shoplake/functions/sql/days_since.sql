SELECT order_id, order_status, (DATE '2026-07-01' - order_date::DATE)::INT AS age_days FROM shop_orders
