WITH pairs AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS purchased_at,
           order_delivered_customer_date AS delivered_at, delivery_delay
    FROM {{clean_order_items}} JOIN {{current_orders}} USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT p.order_id, p.seller_id, p.purchased_at, count(h.order_id) AS delivered_90d,
       count(*) FILTER (h.delivery_delay > 0) AS late_90d, avg(h.delivery_delay) AS avg_delay_90d
FROM pairs p
LEFT JOIN (SELECT * FROM pairs WHERE delivered_at >= purchased_at) h
    ON h.seller_id = p.seller_id AND h.delivered_at < p.purchased_at
    AND h.delivered_at >= p.purchased_at - INTERVAL 90 DAY
GROUP BY ALL
