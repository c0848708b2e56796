SELECT CASE WHEN delivery_delay < 0 THEN 'early' WHEN delivery_delay = 0 THEN 'on_time'
            WHEN delivery_delay <= 3 THEN 'late_1_3' WHEN delivery_delay <= 7 THEN 'late_4_7'
            WHEN delivery_delay >= 8 THEN 'late_8_plus' ELSE 'unknown' END AS delay_band,
       count(DISTINCT o.order_id) AS order_count, count(DISTINCT r.order_id) AS reviewed_orders,
       count(review_score) AS review_count, count(*) FILTER (review_score <= 2) AS low_reviews,
       avg(review_score) AS avg_score
FROM {{current_orders}} o
LEFT JOIN {{clean_reviews}} r ON r.order_id = o.order_id AND review_score BETWEEN 1 AND 5
GROUP BY ALL
