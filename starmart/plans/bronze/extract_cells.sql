-- Every cell of the nine extracts, as text.
SELECT table_name, column_name, cell
FROM (
    SELECT 'raw_customers' AS table_name, to_json(t) AS cells FROM raw_customers t
    UNION ALL SELECT 'raw_geolocation', to_json(t) FROM raw_geolocation t
    UNION ALL SELECT 'raw_orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_payments', to_json(t) FROM raw_payments t
    UNION ALL SELECT 'raw_reviews', to_json(t) FROM raw_reviews t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_category_translation', to_json(t) FROM raw_category_translation t
), unnest(json_keys(cells)) AS names (column_name), (SELECT cells ->> column_name AS cell)
