SELECT constraint_name, count(*) AS fact_rows, count(*) - count(key) AS null_rows,
       count(key) FILTER (orphaned) AS orphan_rows,
       count(DISTINCT key) FILTER (orphaned) AS orphan_keys
FROM {{fact_orphans}}, (
    VALUES ('fk_customer', customer_key, no_customer), ('fk_product', product_key, no_product),
           ('fk_seller', seller_key, no_seller), ('fk_date', date_key::VARCHAR, no_date)
) AS checks (constraint_name, key, orphaned)
GROUP BY ALL
