-- Every ordered pair of products, a product with itself included, and the orders holding both.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT order_id) AS orders
FROM {{clean_order_items}} a JOIN {{clean_order_items}} b USING (order_id)
GROUP BY ALL
