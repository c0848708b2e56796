SELECT p.product_category_name, p.* EXCLUDE (product_category_name),
       t.product_category_name_english,
       coalesce(t.product_category_name_english, p.product_category_name, 'Unknown')
           AS product_category,
       product_weight_g / 1000 AS product_weight_kg,
       product_length_cm::DOUBLE * product_height_cm * product_width_cm AS product_volume_cm3
FROM raw_products p
LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
