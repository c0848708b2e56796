WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category AS category FROM {{categorised_items}}
), subsets (order_id, categories, last_category, set_size) AS (
    SELECT order_id, category, category, 1 FROM members
    UNION ALL
    SELECT order_id, categories || '|' || category, category, set_size + 1
    FROM subsets JOIN members USING (order_id)
    WHERE category > last_category AND set_size < 4
)
SELECT categories, set_size, count(*) AS order_count, count(*) / baskets AS support
FROM subsets, (SELECT count(DISTINCT order_id) AS baskets FROM members)
GROUP BY categories, set_size, baskets
HAVING count(*) >= 3 AND 500 * count(*) >= baskets
