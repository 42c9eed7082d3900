WITH placed AS (
    SELECT listing_id, city_id, country_id,
        count(*) OVER (PARTITION BY city_id, country_id) / count(*) OVER (PARTITION BY city_id) AS agreeing
    FROM current_listings
    WHERE city_id IS NOT NULL AND country_id IS NOT NULL
)
SELECT listing_id, city_id, country_id,
    arg_max(country_id, agreeing) OVER (PARTITION BY city_id) AS usual_country_id,
    max(agreeing) OVER (PARTITION BY city_id) AS usual_share
FROM placed
QUALIFY usual_share > 0.5 AND agreeing < 0.5
