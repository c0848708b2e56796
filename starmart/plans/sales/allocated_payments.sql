WITH items AS (
    SELECT *, greatest(coalesce(price, 0) + coalesce(freight_value, 0), 0) AS billed
    FROM {{clean_order_items}}
)
SELECT order_id, item_sequence, product_id, seller_id, billed,
       coalesce(paid, 0) * coalesce(
           billed / nullif(sum(billed) OVER whole_order, 0), 1 / count(*) OVER whole_order
       ) AS paid_share
FROM items
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid FROM {{clean_payments}} GROUP BY ALL
) USING (order_id)
WINDOW whole_order AS (PARTITION BY order_id)
