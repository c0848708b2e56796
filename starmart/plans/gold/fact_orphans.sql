-- Each fact row's keys, and whether each is orphaned; null for a null key.
SELECT customer_key, product_key, seller_key, date_key,
       customer_key NOT IN (SELECT customer_key FROM {{dim_customers}}) AS no_customer,
       product_key NOT IN (SELECT product_key FROM {{dim_products}} WHERE product_key IS NOT NULL)
           AS no_product,
       seller_key NOT IN (SELECT seller_key FROM {{dim_sellers}} WHERE seller_key IS NOT NULL)
           AS no_seller,
       date_key NOT IN (SELECT date_key FROM {{dim_date}}) AS no_date
FROM {{fact_sales}}
