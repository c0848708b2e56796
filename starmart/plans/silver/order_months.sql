SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_month,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (delivery_delay > 0) AS late_rows,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM {{clean_orders}}
GROUP BY ALL
