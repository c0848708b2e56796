SELECT order_id, customer_unique_id, state AS customer_state,
       order_purchase_timestamp AS purchased_at,
       (order_delivered_customer_date::DATE - purchased_at::DATE)::INTEGER AS delivery_days,
       delivery_delay, coalesce(items, 0) AS item_count, coalesce(sellers, 0) AS seller_count,
       coalesce(goods, 0) AS goods_value, coalesce(freight, 0) AS freight_total,
       coalesce(paid, 0) AS paid_total, avg_review_score
FROM {{current_orders}}
LEFT JOIN {{clean_customers}} USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
           sum(price) AS goods, sum(freight_value) AS freight
    FROM {{clean_order_items}} GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid FROM {{clean_payments}} GROUP BY ALL
) USING (order_id)
LEFT JOIN {{order_scores}} USING (order_id)
