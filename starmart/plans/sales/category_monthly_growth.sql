WITH months AS (
    SELECT product_category, date_trunc('month', purchased_at)::DATE AS purchase_month,
           count(*) AS unit_count, coalesce(sum(price), 0) AS revenue
    FROM {{sales_wide}} WHERE purchased_at IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.purchase_month), 0) AS month_share,
       p.revenue AS previous_revenue, m.revenue / nullif(p.revenue, 0) AS growth_factor
FROM months m
LEFT JOIN months p
    ON p.product_category = m.product_category
    AND p.purchase_month + INTERVAL 1 MONTH = m.purchase_month
