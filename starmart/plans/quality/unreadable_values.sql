WITH conversions (target_type, names) AS (
    VALUES ('int', ['customer_zip_code_prefix', 'geolocation_zip_code_prefix',
                    'seller_zip_code_prefix', 'payment_installments', 'review_score']),
           ('double', ['price', 'freight_value', 'payment_value']),
           ('date', ['review_creation_date']),
           ('timestamp', ['order_purchase_timestamp', 'order_approved_at',
                          'order_delivered_customer_date', 'order_estimated_delivery_date',
                          'review_answer_timestamp'])
), judged AS (
    SELECT *, CASE target_type WHEN 'int' THEN as_int(cell) IS NULL
                               WHEN 'double' THEN as_double(cell) IS NULL
                               ELSE as_timestamp(cell) IS NULL END AS invalid
    FROM {{extract_cells}}
    JOIN (SELECT target_type, unnest(names) AS column_name FROM conversions) USING (column_name)
)
SELECT table_name, column_name, target_type, count(cell) AS value_count,
       count(cell) FILTER (invalid) AS invalid_count, min(cell) FILTER (invalid) AS least_invalid
FROM judged
GROUP BY ALL
