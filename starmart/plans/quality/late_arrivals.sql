SELECT table_name, landed_at::DATE AS landed_date, count(*) AS row_count,
       count(*) - count(lag) AS undated_rows, count(*) FILTER (lag > 1) AS late_rows,
       avg(lag) AS avg_lag_days, max(lag)::INTEGER AS max_lag_days
FROM (
    SELECT 'raw_orders' AS table_name, landed_at,
           landed_at::DATE - greatest(
               as_timestamp(order_purchase_timestamp), as_timestamp(order_approved_at),
               as_timestamp(order_delivered_carrier_date),
               as_timestamp(order_delivered_customer_date))::DATE AS lag
    FROM raw_orders
    UNION ALL
    SELECT 'raw_reviews', landed_at, landed_at::DATE - as_timestamp(review_answer_timestamp)::DATE
    FROM raw_reviews
)
GROUP BY ALL
