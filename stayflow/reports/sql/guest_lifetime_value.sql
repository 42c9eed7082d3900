WITH spenders AS (
    SELECT guest_id, count(*) AS booking_count, round(sum(price::DECIMAL(38, 8)), 2)::DOUBLE AS total_spend,
        min(booking_day) AS first_booking_day, max(booking_day) AS last_booking_day
    FROM current_bookings
    GROUP BY guest_id
)
SELECT *, (max(last_booking_day) OVER () - last_booking_day)::INTEGER AS recency_days,
    (1 + 10 * (rank() OVER (ORDER BY total_spend DESC) - 1) // count(*) OVER ())::INTEGER AS spend_decile
FROM spenders
