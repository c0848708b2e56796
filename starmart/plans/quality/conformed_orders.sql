SELECT order_id, customer_id, order_status, NULL::VARCHAR AS sales_channel,
       as_timestamp(order_purchase_timestamp) AS order_purchase_timestamp,
       as_timestamp(order_delivered_carrier_date) AS order_delivered_carrier_date,
       as_timestamp(order_delivered_customer_date) AS order_delivered_customer_date,
       as_timestamp(order_estimated_delivery_date)::DATE AS order_estimated_delivery_date
FROM raw_orders
