SELECT listing_id, count(*) AS review_count, count(*) - count(rating) AS unrated_count,
    avg(rating) AS mean_rating,
    count(*) FILTER (rating < 2) AS stars_1,
    count(*) FILTER (rating >= 2 AND rating < 3) AS stars_2,
    count(*) FILTER (rating >= 3 AND rating < 4) AS stars_3,
    count(*) FILTER (rating >= 4 AND rating < 5) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5
FROM current_reviews
GROUP BY listing_id
