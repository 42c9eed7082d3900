SELECT l.property_type_id, isodow(booking_day) > 5 AS is_weekend_booking, property_type_name,
    count(*) AS booking_count,
    quantile_cont(check_in_day - booking_day, 0.5) AS median_lead_days,
    quantile_cont(stay_hours, 0.5) AS median_hours,
    quantile_cont(stay_hours, 0.9) AS p90_hours,
    avg(price / no_of_guests) FILTER (no_of_guests > 0) AS mean_price_per_guest
FROM current_bookings
LEFT JOIN current_listings l USING (listing_id)
LEFT JOIN current_property_types USING (property_type_id)
GROUP BY ALL
