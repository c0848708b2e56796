WITH customers AS (
    SELECT customer_id
    FROM (SELECT customer_id, landed_at FROM raw_customers
          UNION ALL SELECT customer_id, landed_at FROM raw_orders)
    GROUP BY ALL HAVING max(landed_at) < '2024-01-01'
), orders AS (
    SELECT order_id FROM raw_orders
    GROUP BY ALL HAVING bool_and((customer_id IN (FROM customers)) IS TRUE)
), marked (layer, table_name, erased) AS (
    SELECT 'bronze', 'raw_customers', customer_id IN (FROM customers) FROM raw_customers
    UNION ALL SELECT 'bronze', 'raw_orders', customer_id IN (FROM customers) FROM raw_orders
    UNION ALL SELECT 'bronze', 'raw_order_items', order_id IN (FROM orders) FROM raw_order_items
    UNION ALL SELECT 'bronze', 'raw_payments', order_id IN (FROM orders) FROM raw_payments
    UNION ALL SELECT 'bronze', 'raw_reviews', order_id IN (FROM orders) FROM raw_reviews
    UNION ALL SELECT 'silver', 'customers', customer_id IN (FROM customers) FROM {{clean_customers}}
    UNION ALL SELECT 'silver', 'orders', customer_id IN (FROM customers) FROM {{clean_orders}}
    UNION ALL SELECT 'silver', 'order_items', order_id IN (FROM orders) FROM {{clean_order_items}}
    UNION ALL SELECT 'silver', 'payments', order_id IN (FROM orders) FROM {{clean_payments}}
    UNION ALL SELECT 'silver', 'reviews', order_id IN (FROM orders) FROM {{clean_reviews}}
    UNION ALL SELECT 'gold', 'dim_customers', customer_key IN (FROM customers) FROM {{dim_customers}}
    UNION ALL SELECT 'gold', 'fact_sales', customer_key IN (FROM customers) FROM {{item_facts}}
)
SELECT layer, table_name, count(*) FILTER (erased) AS rows_deleted,
       count(*) FILTER (erased IS NOT TRUE) AS rows_kept
FROM marked GROUP BY ALL
