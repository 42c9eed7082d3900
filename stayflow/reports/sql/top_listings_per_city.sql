WITH totals AS (
    SELECT city_id, listing_id, count(*) AS booking_count,
        round(sum(price::DECIMAL(38, 8)), 2)::DOUBLE AS revenue
    FROM current_bookings JOIN current_listings USING (listing_id)
    WHERE city_id IS NOT NULL
    GROUP BY ALL
)
SELECT city_id, (row_number() OVER (PARTITION BY city_id ORDER BY revenue DESC, listing_id))::INTEGER AS rank_no,
    city_name, listing_id, booking_count, revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY city_id), 0) AS city_share
FROM totals LEFT JOIN current_cities USING (city_id)
QUALIFY rank_no <= 10
