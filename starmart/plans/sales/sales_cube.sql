SELECT grouping(purchase_year, customer_state, product_category)::INTEGER AS rollup_level,
       purchase_year, customer_state, product_category, count(*) AS unit_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS buyer_count,
       coalesce(sum(price), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight
FROM (SELECT *, year(purchased_at)::INTEGER AS purchase_year FROM {{sales_wide}})
GROUP BY CUBE (purchase_year, customer_state, product_category)
HAVING count(*) > 0
