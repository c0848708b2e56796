WITH points AS (
    SELECT DISTINCT as_int(geolocation_zip_code_prefix) AS zip_prefix,
           geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation
    WHERE isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
), centres AS (
    SELECT zip_prefix, median(lat) AS latitude, median(lng) AS longitude FROM points GROUP BY ALL
)
SELECT zip_prefix, count(*) AS point_count, latitude, longitude,
       count(*) FILTER (2 * 6371 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ** 2
           + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lng - longitude) / 2) ** 2
       ))) > 50) AS stray_points
FROM points JOIN centres USING (zip_prefix)
GROUP BY ALL
