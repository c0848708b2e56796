SELECT * EXCLUDE (product_category, product_weight_kg, product_volume_cm3) FROM {{clean_products}}
