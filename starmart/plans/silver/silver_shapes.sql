SELECT s.table_name, any_value(e.row_count) AS rows_read, count(*) AS rows_written,
       sum(len(json_keys(cells)) - list_count(cells ->> '$.*'))::BIGINT AS null_cells
FROM (
    SELECT 'customers' AS table_name, to_json(t) AS cells FROM {{clean_customers}} t
    UNION ALL SELECT 'geolocation', to_json(t) FROM {{clean_geolocation}} t
    UNION ALL SELECT 'orders', to_json(t) FROM {{clean_orders}} t
    UNION ALL SELECT 'order_items', to_json(t) FROM {{clean_order_items}} t
    UNION ALL SELECT 'payments', to_json(t) FROM {{clean_payments}} t
    UNION ALL SELECT 'reviews', to_json(t) FROM {{clean_reviews}} t
    UNION ALL SELECT 'sellers', to_json(t) FROM {{clean_sellers}} t
    UNION ALL SELECT 'products', to_json(t) FROM {{clean_products}} t
) s
JOIN {{extract_row_counts}} e ON e.table_name = 'raw_' || s.table_name
GROUP BY s.table_name
