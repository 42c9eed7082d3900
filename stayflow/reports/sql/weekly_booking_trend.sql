WITH in_weeks AS (
    SELECT *, date_trunc('week', booking_day)::DATE AS week_start FROM current_bookings
), span AS (
    SELECT min(week_start) + unnest(range(0, max(week_start) - min(week_start) + 1, 7))::INTEGER AS week_start
    FROM in_weeks
), weekly AS (
    SELECT week_start, isoyear(week_start)::INTEGER AS iso_year, weekofyear(week_start)::INTEGER AS week_of_year,
        count(price) AS booking_count, coalesce(sum(price), 0) AS revenue,
        avg((isodow(booking_day) > 5)::INTEGER) AS weekend_share
    FROM span LEFT JOIN in_weeks USING (week_start)
    GROUP BY week_start
)
SELECT *, revenue / nullif(lag(revenue) OVER (ORDER BY week_start), 0) AS revenue_ratio,
    sum(revenue) OVER (ORDER BY week_start ROWS 3 PRECEDING) AS revenue_four_weeks
FROM weekly
