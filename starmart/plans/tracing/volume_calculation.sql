SELECT product_length_cm, product_height_cm, product_width_cm, product_volume_cm3,
       count(*) AS row_count
FROM {{clean_products}} GROUP BY ALL
