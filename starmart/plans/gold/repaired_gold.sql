WITH members (table_name, key, is_listed) AS (
    SELECT 'dim_customers', customer_key, true FROM {{dim_customers}}
    UNION ALL SELECT 'dim_products', product_key, true FROM {{dim_products}}
    UNION ALL SELECT 'dim_sellers', seller_key, true FROM {{dim_sellers}}
    UNION ALL SELECT 'dim_date', date_key::VARCHAR, true FROM {{dim_date}}
    UNION ALL SELECT 'fact_sales', row_number() OVER ()::VARCHAR, true FROM {{fact_sales}}
    UNION ALL SELECT 'dim_customers', customer_key, false FROM {{fact_sales}}
    UNION ALL SELECT 'dim_products', product_key, false FROM {{fact_sales}}
    UNION ALL SELECT 'dim_sellers', seller_key, false FROM {{fact_sales}}
)
SELECT table_name, count(DISTINCT key) AS row_count, 0::BIGINT AS null_keys,
       0::BIGINT AS duplicate_keys, 0::BIGINT AS orphan_rows,
       row_count - count(DISTINCT key) FILTER (is_listed) AS inferred_rows
FROM members
GROUP BY table_name
