WITH closes AS (
    SELECT booking_id, date_trunc('month', feed_date)::DATE AS feed_month, booking_month, price
    FROM dated_bookings WHERE isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY booking_id, feed_month ORDER BY feed_date DESC, listing_id DESC,
        guest_id DESC, booking_date DESC, check_in_time DESC, check_out_time DESC, no_of_guests DESC NULLS LAST,
        price DESC) = 1
), changes AS (
    SELECT later.*, earlier.booking_month AS old_month, earlier.price AS old_price
    FROM closes AS later
    ASOF LEFT JOIN closes AS earlier ON later.booking_id = earlier.booking_id AND later.feed_month > earlier.feed_month
    WHERE later.booking_month IS DISTINCT FROM earlier.booking_month OR later.price <> earlier.price
), totals AS (
    SELECT booking_month, feed_month, count(added) AS bookings_added, coalesce(sum(added), 0) AS revenue_added,
        count(reversed) AS bookings_reversed, coalesce(sum(reversed), 0) AS revenue_reversed
    FROM (
        SELECT booking_month, feed_month, price AS added, NULL AS reversed FROM changes
        UNION ALL
        SELECT old_month, feed_month, NULL, old_price FROM changes WHERE old_price IS NOT NULL
    )
    GROUP BY booking_month, feed_month
)
SELECT *, (sum(bookings_added - bookings_reversed) OVER so_far)::BIGINT AS bookings_at_close,
    sum(revenue_added - revenue_reversed) OVER so_far AS revenue_at_close
FROM totals
WINDOW so_far AS (PARTITION BY booking_month ORDER BY feed_month)
