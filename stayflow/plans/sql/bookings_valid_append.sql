SELECT * FROM bookings
EXCEPT
SELECT * EXCLUDE (is_valid) FROM gated_bookings WHERE NOT is_valid
