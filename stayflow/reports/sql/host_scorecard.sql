WITH sales AS (
    SELECT host_id, count(DISTINCT l.listing_id) AS listing_count, count(DISTINCT b.listing_id) AS booked_listings,
        count(booking_id) AS booking_count, count(DISTINCT guest_id) AS guest_count,
        coalesce(sum(price), 0) AS revenue
    FROM current_listings l LEFT JOIN current_bookings b ON b.listing_id = l.listing_id
    GROUP BY host_id
), opinions AS (
    SELECT host_id, count(review_id) AS review_count, avg(rating) AS mean_rating
    FROM current_listings LEFT JOIN current_reviews USING (listing_id)
    GROUP BY host_id
)
SELECT * FROM sales JOIN opinions USING (host_id)
