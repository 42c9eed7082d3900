WITH balances AS (
    SELECT month_end, month_end - booking_day AS age, price - coalesce(sum(amount), 0) AS owed
    FROM (SELECT DISTINCT last_day(feed_date) AS month_end FROM bookings)
    JOIN current_bookings b ON booking_day <= month_end
    LEFT JOIN current_payments p ON p.booking_id = b.booking_id AND p.feed_date <= month_end
    GROUP BY month_end, b.booking_id, booking_day, price
)
SELECT month_end,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END
        AS age_band,
    count(*) AS open_bookings, sum(owed) AS open_amount
FROM balances
WHERE owed > 0.005
GROUP BY ALL
