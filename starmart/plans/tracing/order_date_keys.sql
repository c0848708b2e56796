SELECT order_id, order_purchase_timestamp, date_key FROM {{dated_orders}}
