WITH steps AS (
    SELECT booking_month,
        EXISTS (SELECT 1 FROM current_payments p WHERE p.booking_id = b.booking_id) AS is_paid,
        check_out_day <= (SELECT max(feed_date) FROM bookings) AS is_over,
        EXISTS (SELECT 1 FROM current_reviews r WHERE r.guest_id = b.guest_id AND r.listing_id = b.listing_id
            AND r.feed_date - b.check_out_day BETWEEN 0 AND 30) AS has_review
    FROM current_bookings b
)
SELECT booking_month, count(*) AS booked, count(*) FILTER (is_paid) AS paid,
    count(*) FILTER (is_paid AND is_over) AS stayed,
    count(*) FILTER (is_paid AND is_over AND has_review) AS reviewed
FROM steps
GROUP BY booking_month
