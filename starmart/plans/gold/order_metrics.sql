-- Joining both children before the sum is what inflates total_order_value.
SELECT o.order_id, customer_id, order_purchase_timestamp::DATE AS order_date,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_date,
       order_purchase_timestamp, order_delivered_customer_date,
       sum(payment_value) AS total_order_value, any_value(paid) AS paid_total,
       coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') AS payment_types,
       avg(review_score) AS avg_review_score
FROM {{clean_orders}} o
LEFT JOIN {{clean_reviews}} USING (order_id)
LEFT JOIN (
    SELECT *, sum(payment_value) OVER (PARTITION BY order_id) AS paid FROM {{clean_payments}}
) USING (order_id)
GROUP BY ALL
