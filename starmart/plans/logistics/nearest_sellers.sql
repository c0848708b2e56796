WITH places AS (
    SELECT side, lat, lng, min(key) AS key FROM {{located_parties}} GROUP BY ALL
), distances AS (
    SELECT c.lat, c.lng, s.key,
           2 * 6371 * asin(sqrt(least(1, sin((s.lat - c.lat) / 2) ** 2
               + cos(c.lat) * cos(s.lat) * sin((s.lng - c.lng) / 2) ** 2))) AS km
    FROM places c, places s
    WHERE c.side = 'customer' AND s.side = 'seller'
)
SELECT customer_key, best.key AS seller_key, best.km AS distance_km
FROM {{dim_customers}}
LEFT JOIN {{located_parties}} p ON p.side = 'customer' AND p.key = customer_key
LEFT JOIN (
    SELECT lat, lng, min({'metres': round(km * 1000), 'key': key, 'km': km}) AS best
    FROM distances GROUP BY ALL
) USING (lat, lng)
