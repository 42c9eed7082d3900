SELECT * EXCLUDE (is_valid), concat_ws(',',
    CASE WHEN review_id IS NULL OR listing_id IS NULL THEN 'missing_value' END,
    CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'invalid_rating' END) AS failure_reasons
FROM gated_reviews
WHERE NOT is_valid
