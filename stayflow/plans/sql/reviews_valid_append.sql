SELECT * FROM reviews
EXCEPT
SELECT * EXCLUDE (is_valid) FROM gated_reviews WHERE NOT is_valid
