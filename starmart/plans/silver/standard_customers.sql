SELECT customer_id, customer_unique_id, as_int(customer_zip_code_prefix) AS zip_code,
       title_case(customer_city) AS city, upper(customer_state) AS state, landed_at
FROM raw_customers
