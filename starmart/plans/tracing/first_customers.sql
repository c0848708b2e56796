SELECT * FROM {{dim_customers}} ORDER BY customer_key LIMIT 5
