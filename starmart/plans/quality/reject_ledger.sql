WITH funnel (table_name, chosen, kept) AS (
    SELECT 'raw_customers', (SELECT count(*) FROM {{chosen_customers}}), count(*)
    FROM {{clean_customers}}
    UNION ALL SELECT 'raw_geolocation', count(*), count(*) FROM {{clean_geolocation}}
    UNION ALL SELECT 'raw_sellers', count(*), count(*) FROM {{clean_sellers}}
    UNION ALL SELECT 'raw_orders', NULL, count(*) FROM {{clean_orders}}
    UNION ALL SELECT 'raw_order_items', NULL, count(*) FROM {{clean_order_items}}
    UNION ALL SELECT 'raw_payments', NULL, count(*) FROM {{clean_payments}}
    UNION ALL SELECT 'raw_reviews', NULL, count(*) FROM {{clean_reviews}}
)
SELECT table_name, outcome, n AS row_count
FROM funnel JOIN {{extract_row_counts}} USING (table_name), (
    VALUES ('kept', kept), ('duplicate_key', row_count - chosen),
           ('missing_value', coalesce(chosen, row_count) - kept)
) AS outcomes (outcome, n)
WHERE n > 0
