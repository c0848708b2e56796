SELECT order_id, item_sequence, product_id, seller_id, price, freight_value, customer_id,
       order_status, order_purchase_timestamp AS purchased_at, delivery_delay, customer_unique_id,
       c.state AS customer_state, s.state AS seller_state, product_category
FROM {{categorised_items}}
JOIN {{current_orders}} USING (order_id)
LEFT JOIN {{clean_customers}} c USING (customer_id)
LEFT JOIN {{clean_sellers}} s USING (seller_id)
