WITH earning_nights AS (
    SELECT booking_id, listing_id, price / greatest(nights, 1) AS earned,
        check_in_day + unnest(range(greatest(nights, 1)))::INTEGER AS night_date
    FROM current_bookings
)
SELECT listing_id, date_trunc('month', night_date)::DATE AS stay_month,
    count(DISTINCT booking_id) AS booking_count, count(*) AS nights_sold, sum(earned) AS revenue,
    avg(earned) AS average_nightly_rate, count(DISTINCT night_date) / day(last_day(min(night_date))) AS occupancy
FROM earning_nights
GROUP BY listing_id, stay_month
