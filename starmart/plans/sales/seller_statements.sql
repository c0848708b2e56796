SELECT seller_id, order_id, purchased_at, row_number() OVER in_time AS order_no, revenue,
       sum(revenue) OVER in_time AS running_revenue,
       lag(purchased_at) OVER in_time AS previous_purchased_at
FROM (
    SELECT seller_id, order_id, purchased_at, coalesce(sum(price), 0) AS revenue
    FROM {{sales_wide}} WHERE purchased_at IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY seller_id ORDER BY purchased_at, order_id)
