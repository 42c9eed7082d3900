WITH pointers AS (
    SELECT 'bookings' AS child_table, 'listing_id' AS child_column, listing_id AS key_value FROM bookings
    UNION ALL SELECT 'bookings', 'guest_id', guest_id FROM bookings
    UNION ALL SELECT 'payments', 'booking_id', booking_id FROM payments
    UNION ALL SELECT 'reviews', 'listing_id', listing_id FROM reviews
    UNION ALL SELECT 'reviews', 'guest_id', guest_id FROM reviews
    UNION ALL SELECT 'listings', 'property_type_id', property_type_id FROM listings
    UNION ALL SELECT 'listings', 'city_id', city_id FROM listings
    UNION ALL SELECT 'listings', 'country_id', country_id FROM listings
), known AS (
    SELECT 'listing_id' AS child_column, listing_id AS key_value FROM listings
    UNION SELECT 'guest_id', guest_id FROM guests
    UNION SELECT 'booking_id', booking_id FROM bookings
    UNION SELECT 'property_type_id', property_type_id FROM property_types
    UNION SELECT 'city_id', city_id FROM cities
    UNION SELECT 'country_id', country_id FROM countries
), dangling AS (
    SELECT * FROM pointers ANTI JOIN known USING (child_column, key_value)
)
SELECT child_table, dangling.child_column, dangling.key_value, count(*) AS row_count,
    min(known.key_value) AS suggested_key
FROM dangling JOIN known
    ON dangling.child_column = known.child_column AND lower(trim(dangling.key_value, ' ')) = lower(trim(known.key_value, ' '))
WHERE trim(dangling.key_value, ' ') <> ''
GROUP BY ALL
HAVING count(DISTINCT known.key_value) = 1
