SELECT customer_id AS customer_key, customer_unique_id, zip_code, c.city AS customer_city,
       c.state AS customer_state, latitude, longitude, landed_at AS updated_at
FROM (SELECT * FROM {{standard_customers}} WHERE COLUMNS(*) IS NOT NULL) c
LEFT JOIN {{clean_geolocation}} ON zip_prefix = zip_code
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY landed_at DESC, customer_unique_id, zip_code, c.city, c.state) = 1
