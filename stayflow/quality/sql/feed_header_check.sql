WITH headers AS (
    SELECT file_name, feed, record_text AS header_text,
        [lower(trim(part, ' "')) FOR part IN string_split(record_text, ',')] AS found,
        CASE feed
            WHEN 'bookings' THEN ['booking_id', 'listing_id', 'guest_id', 'booking_date', 'check_in_time',
                'check_out_time', 'no_of_guests', 'price']
            WHEN 'payments' THEN ['payment_id', 'booking_id', 'amount', 'payment_method']
            WHEN 'reviews' THEN ['review_id', 'listing_id', 'guest_id', 'review_text', 'rating']
        END AS expected
    FROM named_records
    WHERE is_header
)
SELECT file_name, header_text,
    CASE WHEN h.feed IS NULL THEN 'stray_file'
        WHEN found = expected THEN 'ok'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
        WHEN found[1:len(expected)] = expected THEN 'extra_columns'
        ELSE 'mismatch' END AS status,
    count(*) FILTER (NOT is_header) AS record_count,
    count(*) FILTER (NOT is_header AND record_text = header_text) AS repeated_headers,
    count(*) FILTER (NOT is_header AND record_text = '') AS empty_records
FROM headers h JOIN named_records USING (file_name)
GROUP BY ALL
