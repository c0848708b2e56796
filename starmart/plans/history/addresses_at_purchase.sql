SELECT order_id, o.customer_id, order_purchase_timestamp AS purchased_at,
       version_no, zip_code, city, state
FROM {{current_orders}} o
LEFT JOIN {{customer_history}} h
    ON h.customer_id = o.customer_id AND valid_from <= order_purchase_timestamp
    AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
