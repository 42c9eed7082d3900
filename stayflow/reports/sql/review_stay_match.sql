SELECT review_id, booking_id, (r.feed_date - check_out_day)::INTEGER AS days_after_stay,
    CASE WHEN r.guest_id IS NULL THEN 'anonymous' WHEN booking_id IS NULL THEN 'no_stay' ELSE 'verified' END
        AS status
FROM current_reviews r
LEFT JOIN current_bookings b
    ON b.guest_id = r.guest_id AND b.listing_id = r.listing_id AND check_out_day <= r.feed_date
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY check_out_time DESC, booking_id DESC) = 1
