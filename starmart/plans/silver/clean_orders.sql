SELECT *,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
           AS delivery_delay
FROM (
    SELECT * REPLACE (
        as_timestamp(order_purchase_timestamp) AS order_purchase_timestamp,
        as_timestamp(order_approved_at) AS order_approved_at,
        as_timestamp(order_delivered_customer_date) AS order_delivered_customer_date,
        as_timestamp(order_estimated_delivery_date) AS order_estimated_delivery_date)
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
)
