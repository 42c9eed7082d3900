SELECT booking_id, listing_id, guest_id, booking_date, price, host_id, neighborhood, number_of_bedrooms,
    property_type_name, city_name, country_name, guest_name, country AS guest_country, joined_on,
    day_name, month_name, year_no
FROM current_bookings
LEFT JOIN current_listings USING (listing_id)
LEFT JOIN current_property_types USING (property_type_id)
LEFT JOIN current_cities USING (city_id)
LEFT JOIN current_countries USING (country_id)
LEFT JOIN current_guests USING (guest_id)
LEFT JOIN (SELECT * FROM calendar_days QUALIFY row_no = max(row_no) OVER (PARTITION BY calendar_date))
    ON calendar_date = booking_day
