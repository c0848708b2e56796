WITH loads (load_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-07-01'), (3, TIMESTAMP 'infinity')
), versions AS (
    SELECT DISTINCT load_no, cutoff, order_id, customer_id, order_purchase_timestamp,
           order_delivered_customer_date, order_estimated_delivery_date::DATE
    FROM {{clean_orders}} JOIN loads ON landed_at < cutoff
), paid AS (
    SELECT order_id, min(landed_at) AS paid_at
    FROM {{clean_payments}} WHERE payment_value IS NOT NULL GROUP BY ALL
), reviewed AS (
    SELECT order_id, min(landed_at) AS reviewed_at
    FROM {{clean_reviews}} WHERE review_score IS NOT NULL GROUP BY ALL
)
SELECT load_no, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (paid_at < cutoff) AS paid_rows,
       count(*) FILTER (reviewed_at < cutoff) AS reviewed_rows, coalesce(sum(price), 0) AS revenue
FROM versions JOIN {{clean_order_items}} USING (order_id)
LEFT JOIN paid USING (order_id) LEFT JOIN reviewed USING (order_id)
WHERE landed_at < cutoff
GROUP BY ALL
