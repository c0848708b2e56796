SELECT seller_id, as_int(seller_zip_code_prefix) AS zip_code,
       title_case(seller_city) AS city, upper(seller_state) AS state
FROM raw_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY zip_code, city, state) = 1
