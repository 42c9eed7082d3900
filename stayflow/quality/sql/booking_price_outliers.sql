WITH priced AS (
    SELECT booking_id, listing_id, price / nights AS nightly_price,
        median(price / nights) OVER (PARTITION BY listing_id) AS median_nightly_price
    FROM current_bookings
    WHERE nights > 0
    QUALIFY count(*) OVER (PARTITION BY listing_id) >= 5
)
SELECT *, CASE WHEN nightly_price > median_nightly_price THEN 'high' ELSE 'low' END AS direction
FROM priced
WHERE nightly_price > 5 * median_nightly_price OR nightly_price < median_nightly_price / 5
