SELECT booking_id, listing_id, guest_id, booking_day AS booking_date, check_in_time, check_out_time,
    no_of_guests, price, feed_date,
    stay_hours AS booking_duration,
    weekofyear(booking_day)::INTEGER AS week_of_year,
    (dayofweek(booking_day) + 1)::INTEGER AS day_of_week,
    price / nullif(no_of_guests, 0) AS price_per_guest,
    isodow(booking_day) > 5 AS is_weekend_booking
FROM dated_bookings
