SELECT customer_id AS customer_key, customer_id AS customer_id_original, customer_unique_id,
       zip_code, c.city AS customer_city, c.state AS customer_state,
       latitude, longitude, g.city AS geo_city, g.state AS geo_state
FROM {{clean_customers}} c
LEFT JOIN {{clean_geolocation}} g ON zip_prefix = zip_code
