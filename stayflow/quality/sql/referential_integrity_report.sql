WITH sides (child_table, child_column, children, parents) AS (
    SELECT 'bookings', 'listing_id', list(listing_id), (SELECT list(listing_id) FROM listings) FROM bookings
    UNION ALL
    SELECT 'bookings', 'guest_id', list(guest_id), (SELECT list(guest_id) FROM guests) FROM bookings
    UNION ALL
    SELECT 'bookings', 'booking_date', list(make_timestamp(epoch_us(booking_date))::DATE::VARCHAR),
        (SELECT list(calendar_date::VARCHAR) FROM calendar_days)
    FROM bookings
    UNION ALL
    SELECT 'payments', 'booking_id', list(booking_id), (SELECT list(booking_id) FROM bookings) FROM payments
    UNION ALL
    SELECT 'reviews', 'listing_id', list(listing_id), (SELECT list(listing_id) FROM listings) FROM reviews
    UNION ALL
    SELECT 'reviews', 'guest_id', list(guest_id), (SELECT list(guest_id) FROM guests) FROM reviews
    UNION ALL
    SELECT 'listings', 'property_type_id', list(property_type_id),
        (SELECT list(property_type_id) FROM property_types)
    FROM listings
    UNION ALL
    SELECT 'listings', 'city_id', list(city_id), (SELECT list(city_id) FROM cities) FROM listings
    UNION ALL
    SELECT 'listings', 'country_id', list(country_id), (SELECT list(country_id) FROM countries) FROM listings
), orphans AS (
    SELECT child_table, child_column, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_keys
    FROM (SELECT child_table, child_column, unnest(children) AS id FROM sides)
    ANTI JOIN (SELECT child_table, child_column, unnest(parents) AS id FROM sides)
        USING (child_table, child_column, id)
    GROUP BY ALL
)
SELECT child_table, child_column, coalesce(len(children), 0) AS child_rows,
    coalesce(len(children) - list_count(children), 0) AS null_rows,
    coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_keys, 0) AS orphan_keys
FROM sides LEFT JOIN orphans USING (child_table, child_column)
