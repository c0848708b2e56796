SELECT review_creation_date, count(*) AS row_count,
       as_timestamp(review_creation_date)::DATE AS as_date
FROM raw_reviews GROUP BY ALL
