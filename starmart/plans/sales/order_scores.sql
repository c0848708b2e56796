SELECT order_id, avg(review_score) AS avg_review_score
FROM {{clean_reviews}} WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
