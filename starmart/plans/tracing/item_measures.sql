SELECT order_id, product_id AS product_key, seller_id AS seller_key, price AS item_price,
       freight_value AS item_freight_value
FROM {{clean_order_items}}
