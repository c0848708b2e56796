SELECT product_weight_g, product_weight_kg, count(*) AS row_count
FROM {{clean_products}} GROUP BY ALL
