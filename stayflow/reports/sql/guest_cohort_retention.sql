WITH members AS (
    SELECT guest_id, date_trunc('month', joined_on)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_guests
    WHERE joined_on IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, booking_month)::INTEGER AS month_offset, cohort_size,
    count(DISTINCT guest_id) AS active_guests, active_guests / cohort_size AS retention, sum(price) AS revenue
FROM members JOIN current_bookings USING (guest_id)
WHERE booking_month >= cohort_month
GROUP BY 1, 2, 3
