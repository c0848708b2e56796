-- Without fact_key, whose values differ from run to run.
SELECT order_id, customer_key, product_key, seller_key, date_key,
       f.* EXCLUDE (order_id, customer_key, product_key, seller_key, order_date)
FROM {{item_facts}} f
LEFT JOIN {{dim_date}} ON full_date = order_date
