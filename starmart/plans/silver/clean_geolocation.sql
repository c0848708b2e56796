SELECT as_int(geolocation_zip_code_prefix) AS zip_prefix,
       three_decimals(geolocation_lat) AS latitude, three_decimals(geolocation_lng) AS longitude,
       title_case(geolocation_city) AS city, upper(geolocation_state) AS state
FROM raw_geolocation
QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY latitude, longitude, city, state) = 1
