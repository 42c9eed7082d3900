SELECT l.listing_id, any_value(l.review_rating_average) AS previous_average, count(r.rating) AS rated_reviews,
    coalesce(avg(r.rating), any_value(l.review_rating_average)) AS review_rating_average
FROM current_listings l LEFT JOIN current_reviews r USING (listing_id)
GROUP BY l.listing_id
