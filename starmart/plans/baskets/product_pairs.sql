WITH products AS (SELECT * FROM {{shared_orders}} WHERE product_a = product_b)
SELECT p.product_a, p.product_b, p.orders AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, p.orders / a.orders AS confidence,
       confidence / (b.orders / (SELECT count(DISTINCT order_id) FROM {{clean_order_items}}))
           AS lift
FROM {{shared_orders}} p
JOIN products a ON a.product_a = p.product_a
JOIN products b ON b.product_a = p.product_b
WHERE p.product_a < p.product_b AND p.orders >= 2
