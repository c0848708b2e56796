SELECT customer_key, customer_id_original FROM {{dim_customers}}
