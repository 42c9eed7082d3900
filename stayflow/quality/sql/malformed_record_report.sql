SELECT record_no, file_name, len(cells)::INTEGER AS cell_count, concat_ws(',',
    CASE WHEN feed = 'bookings' AND cells[4] IS NOT NULL AND instants[4] IS NULL THEN 'booking_date' END,
    CASE WHEN feed = 'bookings' AND cells[5] IS NOT NULL AND instants[5] IS NULL THEN 'check_in_time' END,
    CASE WHEN feed = 'bookings' AND cells[6] IS NOT NULL AND instants[6] IS NULL THEN 'check_out_time' END,
    CASE WHEN feed = 'bookings' AND cells[7] IS NOT NULL AND integers[7] IS NULL THEN 'no_of_guests' END,
    CASE WHEN feed = 'bookings' AND cells[8] IS NOT NULL AND doubles[8] IS NULL THEN 'price' END,
    CASE WHEN feed = 'payments' AND cells[3] IS NOT NULL AND doubles[3] IS NULL THEN 'amount' END,
    CASE WHEN feed = 'reviews' AND cells[5] IS NOT NULL AND doubles[5] IS NULL THEN 'rating' END)
        AS unparsable_columns
FROM landed_cells
WHERE cell_count <> CASE feed WHEN 'bookings' THEN 8 WHEN 'payments' THEN 4 ELSE 5 END OR unparsable_columns <> ''
