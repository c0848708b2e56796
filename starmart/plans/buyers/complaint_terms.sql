WITH reviews AS (
    SELECT review_score AS score, score <= 2 AS low,
           regexp_extract_all(nfc_normalize(lower(review_comment_message)), '[\p{L}\p{M}\p{Nd}]+')
               AS words
    FROM {{clean_reviews}} WHERE score BETWEEN 1 AND 5 AND len(words) > 0
), terms AS (
    SELECT score, low,
           unnest(list_distinct(words || [words[n] || ' ' || words[n + 1]
                                          FOR n IN range(1, len(words))])) AS term
    FROM reviews
)
SELECT term, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS other_reviews,
       avg(score) AS avg_score,
       (low_reviews + 0.5) / ((SELECT count(*) FROM reviews WHERE low) - low_reviews + 0.5)
       / (other_reviews + 0.5) * ((SELECT count(*) FROM reviews WHERE NOT low) - other_reviews + 0.5)
           AS odds_ratio
FROM terms GROUP BY term HAVING count(*) >= 5
