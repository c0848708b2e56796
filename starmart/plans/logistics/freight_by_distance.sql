SELECT (floor(km / 250) * 250)::INTEGER AS band_km, count(*) AS unit_count,
       count(*) FILTER (delivery_delay > 0) AS late_units, avg(km) AS avg_distance_km,
       avg(freight_value) AS avg_freight
FROM (
    SELECT delivery_delay, freight_value,
           sin((s.lat - c.lat) / 2) ** 2
               + cos(c.lat) * cos(s.lat) * sin((s.lng - c.lng) / 2) ** 2 AS h,
           2 * 6371 * asin(sqrt(if(h > 1, 1, h))) AS km
    FROM {{sales_wide}}
    LEFT JOIN {{located_parties}} c ON c.side = 'customer' AND c.key = customer_id
    LEFT JOIN {{located_parties}} s ON s.side = 'seller' AND s.key = seller_id
)
GROUP BY ALL
