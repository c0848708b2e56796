SELECT side, key, radians(latitude) AS lat, radians(longitude) AS lng
FROM (
    SELECT 'customer' AS side, customer_key AS key, latitude, longitude FROM {{dim_customers}}
    UNION ALL SELECT 'seller', seller_key, latitude, longitude FROM {{dim_sellers}}
)
WHERE key IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
