SELECT booking_id, listing_id, guest_id, booking_date, check_in_time, check_out_time, no_of_guests, price,
    feed_date,
    (SELECT min(l.feed_date) FROM loaded_bookings l WHERE l.booking_id = c.booking_id AND isfinite(l.price))
        AS first_feed_date
FROM current_bookings c
