WITH first_arrivals AS (
    SELECT booking_day, feed_date - booking_day AS delay
    FROM dated_bookings
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY feed_date, booking_date) = 1
)
SELECT booking_day, count(*) AS booking_count, count(*) FILTER (delay <= 0) AS on_time,
    count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week,
    count(*) FILTER (delay BETWEEN 8 AND 30) AS within_month,
    count(*) FILTER (delay > 30) AS over_month, max(delay)::INTEGER AS max_delay_days
FROM first_arrivals
GROUP BY booking_day
