WITH traced AS (
    SELECT p.*,
        (SELECT min(b.feed_date) FROM loaded_bookings b WHERE b.booking_id = p.booking_id) AS booking_feed_date,
        EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = p.booking_id) AS is_known
    FROM loaded_payments p
    WHERE NOT EXISTS (
        SELECT 1 FROM loaded_bookings b WHERE b.booking_id = p.booking_id AND b.feed_date <= p.feed_date
    )
)
SELECT payment_id, booking_id, amount, payment_method, feed_date,
    CASE WHEN booking_feed_date IS NOT NULL THEN 'booking_late' WHEN is_known THEN 'booking_quarantined'
        ELSE 'booking_unknown' END AS cause,
    booking_feed_date
FROM traced
