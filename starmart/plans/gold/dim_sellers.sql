SELECT seller_id AS seller_key, seller_id AS seller_id_original, zip_code, s.city, s.state,
       latitude, longitude
FROM {{clean_sellers}} s
LEFT JOIN {{clean_geolocation}} ON zip_prefix = zip_code
