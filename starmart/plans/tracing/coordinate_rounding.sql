SELECT geolocation_lat, geolocation_lng, three_decimals(geolocation_lat) AS latitude,
       three_decimals(geolocation_lng) AS longitude, count(*) AS row_count
FROM raw_geolocation GROUP BY ALL
