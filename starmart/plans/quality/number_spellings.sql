SELECT column_name, raw_value, count(*) AS row_count,
       as_int(raw_value) AS as_int, as_double(raw_value) AS as_double
FROM (
    SELECT 'customer_zip_code_prefix' AS column_name, customer_zip_code_prefix AS raw_value
    FROM raw_customers
    UNION ALL SELECT 'price', price FROM raw_order_items
    UNION ALL SELECT 'payment_installments', payment_installments FROM raw_payments
    UNION ALL SELECT 'review_score', review_score FROM raw_reviews
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
