SELECT review_id AS reviewId, listing_id AS listingId, guest_id AS guestId,
    coalesce(review_text, '') AS reviewText, coalesce(rating, 0) AS rating
FROM loaded_reviews
