SELECT product_id AS product_key, product_id AS product_id_original, product_category,
       product_weight_kg, product_volume_cm3
FROM {{clean_products}}
