WITH at_depths AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth FROM current_bookings LEFT JOIN current_listings USING (listing_id)
)
SELECT booking_month, depth, CASE WHEN depth >= 1 THEN country_id END AS country_id,
    CASE WHEN depth >= 2 THEN city_id END AS city_id,
    CASE WHEN depth >= 3 THEN property_type_id END AS property_type_id,
    count(*) AS booking_count, count(DISTINCT guest_id) AS guest_count, sum(price) AS revenue
FROM at_depths
GROUP BY 1, 2, 3, 4, 5
