SELECT * FROM raw_order_items WHERE COLUMNS('_id$') IS NOT NULL
