SELECT seller_state, r.customer_state, count(*) AS order_count,
       count(*) FILTER (delivery_delay > 0) AS late_orders, avg(delivery_days) AS avg_days,
       quantile_cont(delivery_days, 0.5) AS median_days,
       quantile_cont(delivery_days, 0.9) AS p90_days
FROM (SELECT DISTINCT order_id, seller_state, customer_state FROM {{sales_wide}}) r
JOIN {{order_summary}} USING (order_id)
WHERE delivery_days >= 0
GROUP BY ALL
