SELECT order_id, customer_id AS customer_key, product_id AS product_key, seller_id AS seller_key,
       order_date, order_purchase_timestamp, order_delivered_customer_date, delivered_date,
       estimated_date, price AS item_price, freight_value AS item_freight_value,
       total_order_value, avg_review_score, payment_types
FROM {{clean_order_items}} JOIN {{order_metrics}} USING (order_id)
