SELECT p.*, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM {{clean_payments}} p JOIN {{current_orders}} USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
