WITH uses AS (
    SELECT review_id, rating, term, count(*) AS occurrences
    FROM (
        SELECT review_id, rating, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS term
        FROM current_reviews
        WHERE rating IS NOT NULL
    )
    GROUP BY ALL
)
SELECT term, count(*) AS review_count, sum(occurrences)::BIGINT AS occurrence_count, avg(rating) AS mean_rating,
    count(*) FILTER (rating <= 2) / count(*) AS low_rating_share
FROM uses
GROUP BY term
HAVING count(*) >= 5
