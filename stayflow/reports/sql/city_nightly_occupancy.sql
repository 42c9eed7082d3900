SELECT city_id, night_date, count(*) AS stay_count, count(DISTINCT listing_id) AS occupied_listings,
    sum(greatest(coalesce(no_of_guests, 0), 0))::BIGINT AS people,
    count(DISTINCT listing_id) / any_value(listing_count) AS occupancy
FROM stay_nights
JOIN current_listings USING (listing_id)
JOIN (SELECT city_id, count(*) AS listing_count FROM current_listings GROUP BY city_id) USING (city_id)
GROUP BY city_id, night_date
