SELECT product_category,
       row_number() OVER (
           PARTITION BY product_category
           ORDER BY count(*) DESC, count(DISTINCT order_id) DESC, product_id
       )::INTEGER AS sales_rank,
       product_id, count(*) AS unit_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(price), 0) AS revenue
FROM {{sales_wide}}
GROUP BY product_category, product_id
QUALIFY sales_rank <= 10
