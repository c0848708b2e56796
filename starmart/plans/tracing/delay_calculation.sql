SELECT order_estimated_delivery_date::DATE AS estimated_date,
       order_delivered_customer_date::DATE AS delivered_date, delivery_delay, count(*) AS row_count
FROM {{clean_orders}} GROUP BY ALL
