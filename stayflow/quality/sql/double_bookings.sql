WITH lasting AS (SELECT * FROM current_bookings WHERE check_in_time < check_out_time)
SELECT a.booking_id, a.listing_id, a.check_in_time, a.check_out_time, count(*) AS overlap_count
FROM lasting a
JOIN lasting b ON a.listing_id = b.listing_id AND a.booking_id <> b.booking_id
    AND a.check_in_time < b.check_out_time AND b.check_in_time < a.check_out_time
GROUP BY ALL
