SELECT finding, key_value, count(*) AS row_count
FROM (
    SELECT 'item_without_order' AS finding, order_id AS key_value
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'payment_without_order', order_id
    FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'review_without_order', order_id
    FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'order_without_item', order_id
    FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
    UNION ALL SELECT 'order_without_payment', order_id
    FROM raw_orders ANTI JOIN raw_payments USING (order_id)
    UNION ALL SELECT 'order_without_customer', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
