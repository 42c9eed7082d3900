WITH texts (feed, feed_date, column_name, cell) AS (
    SELECT 'bookings', feed_date,
        unnest(['booking_id', 'listing_id', 'guest_id', 'booking_date', 'check_in_time', 'check_out_time']),
        unnest([booking_id, listing_id, guest_id, epoch_us(booking_date)::VARCHAR,
            epoch_us(check_in_time)::VARCHAR, epoch_us(check_out_time)::VARCHAR])
    FROM bookings
    UNION ALL
    SELECT 'payments', feed_date, unnest(['payment_id', 'booking_id', 'payment_method']),
        unnest([payment_id, booking_id, payment_method])
    FROM payments
    UNION ALL
    SELECT 'reviews', feed_date, unnest(['review_id', 'listing_id', 'guest_id', 'review_text']),
        unnest([review_id, listing_id, guest_id, review_text])
    FROM reviews
), numbers (feed, feed_date, column_name, number) AS (
    SELECT 'bookings', feed_date, 'no_of_guests', no_of_guests::DOUBLE FROM bookings
    UNION ALL SELECT 'bookings', feed_date, 'price', price FROM bookings
    UNION ALL SELECT 'payments', feed_date, 'amount', amount FROM payments
    UNION ALL SELECT 'reviews', feed_date, 'rating', rating FROM reviews
)
SELECT feed, date_trunc('month', feed_date)::DATE AS feed_month, column_name, count(*) AS row_count,
    count(*) - count(cell) - count(number) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(DISTINCT cell) + count(DISTINCT number) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number
FROM (FROM texts UNION ALL BY NAME FROM numbers)
GROUP BY feed, feed_month, column_name
