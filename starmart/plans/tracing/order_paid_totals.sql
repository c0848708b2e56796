SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS paid_total
FROM {{clean_payments}} GROUP BY ALL
