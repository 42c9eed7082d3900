WITH homes AS (
    SELECT guest_id, min(country_id) AS origin_country_id
    FROM current_guests JOIN current_countries ON lower(trim(country, ' ')) = lower(trim(country_name, ' '))
    GROUP BY guest_id
), flows AS (
    SELECT origin_country_id, country_id AS destination_country_id, count(*) AS booking_count,
        count(DISTINCT guest_id) AS guest_count, sum(price) AS revenue
    FROM current_bookings LEFT JOIN homes USING (guest_id) LEFT JOIN current_listings USING (listing_id)
    GROUP BY ALL
)
SELECT *, booking_count / sum(booking_count) OVER (PARTITION BY origin_country_id) AS origin_share FROM flows
