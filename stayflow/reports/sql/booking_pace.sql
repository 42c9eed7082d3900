SELECT city_id, arrival_month, days_ahead,
    count(*) FILTER (lead_days >= days_ahead) AS booking_count,
    coalesce(sum(price) FILTER (lead_days >= days_ahead), 0) AS revenue,
    booking_count / count(*) AS booked_share
FROM (
    SELECT city_id, date_trunc('month', check_in_day)::DATE AS arrival_month, check_in_day - booking_day AS lead_days,
        price, unnest([0, 7, 14, 30, 60, 90, 180]) AS days_ahead
    FROM current_bookings LEFT JOIN current_listings USING (listing_id)
)
GROUP BY city_id, arrival_month, days_ahead
