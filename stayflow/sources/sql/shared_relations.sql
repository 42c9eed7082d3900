-- The relations that the statements share, over views named after the stored tables.
WITH gated_bookings AS (
    SELECT *, coalesce(booking_id IS NOT NULL AND listing_id IS NOT NULL AND guest_id IS NOT NULL
        AND booking_date IS NOT NULL AND check_in_time <= check_out_time AND price > 0, false) AS is_valid
    FROM bookings
), gated_payments AS (
    SELECT *, coalesce(payment_id IS NOT NULL AND booking_id IS NOT NULL AND payment_method IS NOT NULL
        AND amount > 0, false) AS is_valid
    FROM payments
), gated_reviews AS (
    SELECT *, review_id IS NOT NULL AND listing_id IS NOT NULL
        AND (rating IS NULL OR rating BETWEEN 1 AND 5) AS is_valid
    FROM reviews
), gated_rows AS (
    SELECT 'bookings' AS feed, booking_id AS record_id, feed_date, is_valid,
        [listing_id, guest_id, epoch_us(booking_date)::VARCHAR, epoch_us(check_in_time)::VARCHAR,
            epoch_us(check_out_time)::VARCHAR, no_of_guests::VARCHAR, price::VARCHAR] AS content
    FROM gated_bookings
    UNION ALL
    SELECT 'payments', payment_id, feed_date, is_valid, [booking_id, amount::VARCHAR, payment_method]
    FROM gated_payments
    UNION ALL
    SELECT 'reviews', review_id, feed_date, is_valid, [listing_id, guest_id, review_text, rating::VARCHAR]
    FROM gated_reviews
), loaded_bookings AS (
    SELECT DISTINCT * EXCLUDE (is_valid) FROM gated_bookings WHERE is_valid
), loaded_payments AS (
    SELECT DISTINCT * EXCLUDE (is_valid) FROM gated_payments WHERE is_valid
), loaded_reviews AS (
    SELECT DISTINCT * EXCLUDE (is_valid) FROM gated_reviews WHERE is_valid
), dated_bookings AS (
    SELECT *,
        make_timestamp(epoch_us(booking_date))::DATE AS booking_day,
        date_trunc('month', booking_day)::DATE AS booking_month,
        make_timestamp(epoch_us(check_in_time))::DATE AS check_in_day,
        make_timestamp(epoch_us(check_out_time))::DATE AS check_out_day,
        check_out_day - check_in_day AS nights,
        (floor(epoch_us(check_out_time) / 1e6) - floor(epoch_us(check_in_time) / 1e6)) / 3600 AS stay_hours
    FROM loaded_bookings
), current_bookings AS (
    SELECT * FROM dated_bookings WHERE isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY feed_date DESC, listing_id DESC, guest_id DESC,
        booking_date DESC, check_in_time DESC, check_out_time DESC, no_of_guests DESC NULLS LAST, price DESC) = 1
), current_payments AS (
    SELECT * FROM loaded_payments WHERE isfinite(amount)
    QUALIFY row_number() OVER (PARTITION BY payment_id
        ORDER BY feed_date DESC, booking_id DESC, amount DESC, payment_method DESC) = 1
), current_reviews AS (
    SELECT * FROM loaded_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY feed_date DESC, listing_id DESC,
        guest_id DESC NULLS LAST, review_text DESC NULLS LAST, rating DESC NULLS LAST) = 1
), stay_nights AS (
    SELECT *, check_in_day + unnest(range(nights))::INTEGER AS night_date FROM current_bookings
), current_listings AS (
    SELECT * FROM listings WHERE listing_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY listing_id)
), current_guests AS (
    SELECT * FROM guests WHERE guest_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY guest_id)
), current_property_types AS (
    SELECT * FROM property_types QUALIFY row_no = max(row_no) OVER (PARTITION BY property_type_id)
), current_cities AS (
    SELECT * FROM cities QUALIFY row_no = max(row_no) OVER (PARTITION BY city_id)
), current_countries AS (
    SELECT * FROM countries QUALIFY row_no = max(row_no) OVER (PARTITION BY country_id)
), named_records AS (
    SELECT * REPLACE (regexp_replace(record_text, '\r$', '') AS record_text),
        try_cast(regexp_extract(file_name, '^(bookings|payments|reviews)-(\d{4}-\d\d-\d\d)\.csv$', 2) AS DATE)
            AS feed_date,
        CASE WHEN feed_date IS NOT NULL THEN split_part(file_name, '-', 1) END AS feed,
        record_no = min(record_no) OVER (PARTITION BY file_name) AS is_header
    FROM landing_records
), landed_cells AS (
    SELECT record_no, file_name, feed, feed_date,
        [nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells,
        [CASE WHEN regexp_full_match(cell, '[+-]?\d+') THEN try_cast(cell AS INTEGER) END
            FOR cell IN cells] AS integers,
        [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
            THEN try_cast(cell AS DOUBLE) END FOR cell IN cells] AS doubles,
        [try_cast(CASE
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN cell || ' 00:00:00Z'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?') THEN cell || 'Z'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN cell
            END AS TIMESTAMPTZ) FOR cell IN cells] AS instants
    FROM named_records
    WHERE feed IS NOT NULL AND NOT is_header AND record_text <> ''
), landed_bookings AS (
    SELECT DISTINCT cells[1] AS booking_id, cells[2] AS listing_id, cells[3] AS guest_id,
        instants[4] AS booking_date, instants[5] AS check_in_time, instants[6] AS check_out_time,
        integers[7] AS no_of_guests, doubles[8] AS price, feed_date
    FROM landed_cells
    WHERE feed = 'bookings' AND booking_id IS NOT NULL AND listing_id IS NOT NULL AND guest_id IS NOT NULL
        AND booking_date IS NOT NULL AND check_in_time <= check_out_time AND price > 0
), landed_payments AS (
    SELECT DISTINCT cells[1] AS payment_id, cells[2] AS booking_id, doubles[3] AS amount,
        cells[4] AS payment_method, feed_date
    FROM landed_cells
    WHERE feed = 'payments' AND payment_id IS NOT NULL AND booking_id IS NOT NULL
        AND payment_method IS NOT NULL AND amount > 0
), landed_reviews AS (
    SELECT DISTINCT cells[1] AS review_id, cells[2] AS listing_id, cells[3] AS guest_id,
        cells[4] AS review_text, doubles[5] AS rating, feed_date
    FROM landed_cells
    WHERE feed = 'reviews' AND review_id IS NOT NULL AND listing_id IS NOT NULL
        AND (rating IS NULL OR rating BETWEEN 1 AND 5)
)
