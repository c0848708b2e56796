SELECT i.*, coalesce(category, 'Unknown') AS product_category
FROM {{clean_order_items}} i
LEFT JOIN (
    SELECT product_id, min(product_category) AS category FROM {{clean_products}} GROUP BY ALL
) USING (product_id)
