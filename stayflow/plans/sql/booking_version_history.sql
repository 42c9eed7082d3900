WITH daily AS (
    SELECT *, (listing_id, guest_id, booking_date, check_in_time, check_out_time, no_of_guests, price) AS content
    FROM loaded_bookings
    WHERE isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY booking_id, feed_date ORDER BY listing_id DESC, guest_id DESC,
        booking_date DESC, check_in_time DESC, check_out_time DESC, no_of_guests DESC NULLS LAST, price DESC) = 1
), changed AS (
    SELECT * FROM daily
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY booking_id ORDER BY feed_date)
)
SELECT * EXCLUDE (feed_date, content), (row_number() OVER by_day)::INTEGER AS version_no,
    feed_date AS valid_from, lead(feed_date) OVER by_day AS valid_to
FROM changed
WINDOW by_day AS (PARTITION BY booking_id ORDER BY feed_date)
