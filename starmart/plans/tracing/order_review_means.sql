SELECT order_id, count(*) AS review_rows, avg(review_score) AS avg_review_score
FROM {{clean_reviews}} GROUP BY ALL
