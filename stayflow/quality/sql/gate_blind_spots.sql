WITH examined AS (
    SELECT 'bookings' AS feed, [booking_id, listing_id, guest_id] AS ids,
        [CASE WHEN NOT isfinite(price) THEN 'not_finite' END,
            CASE WHEN coalesce(no_of_guests, 0) < 1 THEN 'no_guests' END,
            CASE WHEN check_in_time = check_out_time THEN 'zero_length' END,
            CASE WHEN booking_date > check_in_time THEN 'booked_after_check_in' END] AS warnings
    FROM gated_bookings WHERE is_valid
    UNION ALL
    SELECT 'payments', [payment_id, booking_id], [CASE WHEN NOT isfinite(amount) THEN 'not_finite' END]
    FROM gated_payments WHERE is_valid
    UNION ALL
    SELECT 'reviews', [review_id, listing_id, guest_id], [CASE WHEN rating IS NULL THEN 'not_rated' END]
    FROM gated_reviews WHERE is_valid
), raised AS (
    SELECT feed, ids[1] AS record_id, unnest(warnings) AS warning FROM examined
    UNION ALL
    SELECT feed, ids[1], 'untidy_id' FROM examined
    WHERE len([id FOR id IN ids IF id = '' OR id LIKE ' %' OR id LIKE '% ']) > 0
)
SELECT feed, record_id, warning, count(*) AS row_count FROM raised WHERE warning IS NOT NULL GROUP BY ALL
