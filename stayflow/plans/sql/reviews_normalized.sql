SELECT * REPLACE (coalesce(review_text, '') AS review_text, coalesce(rating, 0) AS rating),
    lower(coalesce(review_text, '')) AS review_text_lowercase
FROM loaded_reviews
