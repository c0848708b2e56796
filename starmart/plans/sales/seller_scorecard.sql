SELECT *
FROM (
    SELECT seller_id, count(*) AS unit_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT product_id) AS product_count, coalesce(sum(price), 0) AS revenue
    FROM {{sales_wide}} GROUP BY ALL
)
JOIN (
    SELECT seller_id, count(delivery_delay) AS timed_orders,
           avg((delivery_delay > 0)::INTEGER) AS late_share,
           avg(avg_review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id, delivery_delay FROM {{sales_wide}})
    LEFT JOIN {{order_scores}} USING (order_id)
    GROUP BY ALL
) USING (seller_id)
