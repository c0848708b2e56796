SELECT o.order_id, customer_id, o.landed_at AS order_landed_at,
       payment_sequence, payment_type, payment_value, p.landed_at AS payment_landed_at
FROM {{clean_orders}} o
LEFT JOIN {{clean_payments}} p
    ON p.order_id = o.order_id
    AND p.landed_at BETWEEN o.landed_at - INTERVAL 48 HOUR AND o.landed_at + INTERVAL 48 HOUR
