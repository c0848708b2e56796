SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_number, customer_unique_id
FROM {{clean_customers}}
