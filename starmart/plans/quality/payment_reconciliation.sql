WITH items AS (
    SELECT order_id, count(*) AS n, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount,
           bool_or(price IS NULL OR freight_value IS NULL) AS unreadable
    FROM {{clean_order_items}} GROUP BY ALL
), payments AS (
    SELECT order_id, count(*) AS n, sum(coalesce(payment_value, 0)) AS amount,
           bool_or(payment_value IS NULL) AS unreadable
    FROM {{clean_payments}} GROUP BY ALL
)
SELECT order_id, coalesce(i.n, 0) AS item_count, coalesce(p.n, 0) AS payment_count,
       coalesce(i.amount, 0) AS billed, coalesce(p.amount, 0) AS paid,
       CASE WHEN i.n IS NULL THEN 'no_items'
            WHEN p.n IS NULL THEN 'no_payments'
            WHEN i.unreadable OR p.unreadable THEN 'unreadable'
            WHEN abs(billed - paid) < 0.005 THEN 'matched'
            WHEN paid > billed THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM items i FULL JOIN payments p USING (order_id)
