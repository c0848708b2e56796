SELECT product_category_name, product_category_name_english, product_category, count(*) AS row_count
FROM {{clean_products}} GROUP BY ALL
