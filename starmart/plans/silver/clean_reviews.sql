SELECT * REPLACE (
    as_int(review_score) AS review_score,
    as_timestamp(review_creation_date)::DATE AS review_creation_date,
    as_timestamp(review_answer_timestamp) AS review_answer_timestamp)
FROM raw_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
