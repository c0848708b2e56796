SELECT * REPLACE (as_double(price) AS price, as_double(freight_value) AS freight_value)
FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
