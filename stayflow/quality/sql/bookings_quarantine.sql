SELECT * EXCLUDE (is_valid), concat_ws(',',
    CASE WHEN booking_id IS NULL OR listing_id IS NULL OR guest_id IS NULL OR booking_date IS NULL
        OR check_in_time IS NULL OR check_out_time IS NULL OR price IS NULL THEN 'missing_value' END,
    CASE WHEN price <= 0 THEN 'invalid_price' END,
    CASE WHEN check_in_time > check_out_time THEN 'invalid_dates' END) AS failure_reasons
FROM gated_bookings
WHERE NOT is_valid
