WITH spellings AS (
    SELECT upper(trim(state, ' ')) AS state, city AS spelling, count(*) AS row_count
    FROM (
        SELECT customer_city AS city, customer_state AS state FROM raw_customers
        UNION ALL SELECT seller_city, seller_state FROM raw_sellers
        UNION ALL SELECT geolocation_city, geolocation_state FROM raw_geolocation
    )
    WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, trim(regexp_replace(strip_accents(lower(spelling)), '[ -]+', ' ', 'g'), ' ') AS city_key,
       first(spelling) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, spelling)
           AS standard_spelling
FROM spellings
