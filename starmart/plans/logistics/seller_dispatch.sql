WITH shipments AS (
    SELECT seller_id, order_id, delivery_delay > 0 AS is_late,
           as_timestamp(order_delivered_carrier_date) AS handed_over,
           min(as_timestamp(shipping_limit_date)) AS deadline
    FROM {{clean_order_items}} JOIN {{current_orders}} USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, count(*) AS order_count, count(handed_over > deadline) AS timed_orders,
       count(*) FILTER (handed_over > deadline) AS missed_deadlines,
       avg(epoch(handed_over - deadline) / 86400) FILTER (handed_over > deadline) AS avg_days_over,
       count(*) FILTER (is_late AND handed_over > deadline) AS late_by_seller,
       count(*) FILTER (is_late AND handed_over <= deadline) AS late_by_carrier
FROM shipments
GROUP BY seller_id
