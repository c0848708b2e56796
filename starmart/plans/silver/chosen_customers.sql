SELECT * EXCLUDE (landed_at)
FROM {{standard_customers}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_unique_id, zip_code, city, state) = 1
