WITH RECURSIVE edges AS (
    SELECT product_a, product_b, orders / sum(orders) OVER (PARTITION BY product_a) AS share
    FROM {{shared_orders}} WHERE product_a <> product_b
), ranks (step, n, product_id, neighbour_count, score) AS (
    SELECT 0, count(*) OVER (), product_a, count(*), 1 / count(*) OVER ()
    FROM edges GROUP BY product_a
    UNION ALL
    SELECT step + 1, n, product_b, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM ranks JOIN edges ON product_a = product_id
    WHERE step < 10
    GROUP BY step, n, product_b
)
SELECT product_id, neighbour_count, score FROM ranks WHERE step = 10
