SELECT order_id, item_sequence, product_id, seller_id, price, median_price,
       price / median_price AS price_ratio
FROM {{clean_order_items}}
JOIN (
    SELECT product_id, median(price) AS median_price
    FROM {{clean_order_items}} WHERE price > 0 GROUP BY ALL HAVING count(*) >= 5
) USING (product_id)
WHERE price > 0 AND (price > 10 * median_price OR price < median_price / 10)
