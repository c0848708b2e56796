SELECT table_name, key_value, key_sequence, count(*) AS row_count,
       count(DISTINCT json_merge_patch(cells, '{"landed_at": null}')) AS version_count
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value, NULL::INTEGER AS key_sequence,
           to_json(t) AS cells
    FROM raw_customers t
    UNION ALL SELECT 'raw_orders', order_id, NULL, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', order_id, item_sequence, to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_payments', order_id, payment_sequence, to_json(t) FROM raw_payments t
    UNION ALL SELECT 'raw_reviews', review_id, NULL, to_json(t) FROM raw_reviews t
    UNION ALL SELECT 'raw_sellers', seller_id, NULL, to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_products', product_id, NULL, to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_category_translation', product_category_name, NULL, to_json(t)
    FROM raw_category_translation t
)
GROUP BY ALL
HAVING count(*) > 1
