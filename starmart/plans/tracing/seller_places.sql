SELECT s.*, latitude, longitude, g.city AS geo_city, g.state AS geo_state
FROM {{clean_sellers}} s LEFT JOIN {{clean_geolocation}} g ON zip_prefix = zip_code
