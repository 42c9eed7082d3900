WITH versions (table_name, key_value, row_no, version_no) AS (
    SELECT 'listings', listing_id, row_no, dense_rank() OVER (ORDER BY host_id, neighborhood, property_type_id,
        city_id, country_id, number_of_bedrooms, number_of_bathrooms, review_rating_average)
    FROM listings
    UNION ALL
    SELECT 'guests', guest_id, row_no, dense_rank() OVER (ORDER BY guest_name, email, country, joined_on)
    FROM guests
    UNION ALL
    SELECT 'property_types', property_type_id, row_no, dense_rank() OVER (ORDER BY property_type_name)
    FROM property_types
    UNION ALL
    SELECT 'cities', city_id, row_no, dense_rank() OVER (ORDER BY city_name) FROM cities
    UNION ALL
    SELECT 'countries', country_id, row_no, dense_rank() OVER (ORDER BY country_name) FROM countries
    UNION ALL
    SELECT 'calendar_days', calendar_date::VARCHAR, row_no,
        dense_rank() OVER (ORDER BY day_name, month_name, year_no)
    FROM calendar_days
    UNION ALL
    SELECT 'locations', location_id, row_no, dense_rank() OVER (ORDER BY latitude, longitude) FROM locations
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version_no) AS version_count,
    max(row_no) AS latest_row_no,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN version_count > 1 THEN 'conflict' ELSE 'copy' END AS problem
FROM versions
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
