SELECT * REPLACE (as_double(price) AS price, as_double(freight_value) AS freight_value)
FROM raw_order_items
