SELECT * FROM raw_order_items
