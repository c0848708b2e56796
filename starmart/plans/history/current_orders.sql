SELECT * FROM {{clean_orders}}
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_at DESC, order_delivered_customer_date DESC NULLS LAST, customer_id,
             order_status, order_purchase_timestamp, order_approved_at,
             order_delivered_carrier_date, order_estimated_delivery_date) = 1
