WITH gold_keys AS (
    SELECT 'dim_customers' AS table_name, customer_key AS key FROM {{dim_customers}}
    UNION ALL SELECT 'dim_products', product_key FROM {{dim_products}}
    UNION ALL SELECT 'dim_sellers', seller_key FROM {{dim_sellers}}
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM {{dim_date}}
    UNION ALL SELECT 'fact_sales', row_number() OVER ()::VARCHAR FROM {{fact_sales}}
)
SELECT table_name, sum(n)::BIGINT AS row_count, sum(if(key IS NULL, n, 0))::BIGINT AS null_keys,
       count(key) FILTER (n > 1) AS duplicate_keys
FROM (SELECT table_name, key, count(*) AS n FROM gold_keys GROUP BY ALL)
GROUP BY ALL
