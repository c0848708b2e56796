SELECT customer_state, upper(customer_state) AS state, count(*) AS row_count
FROM raw_customers GROUP BY ALL
