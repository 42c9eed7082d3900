WITH grid AS (
    SELECT floor(latitude * 4)::INTEGER AS lat_cell, floor(longitude * 4)::INTEGER AS lon_cell,
        count(*) AS location_count
    FROM (SELECT * FROM locations QUALIFY row_no = max(row_no) OVER (PARTITION BY location_id))
    WHERE location_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY ALL
)
SELECT a.*, sum(b.location_count)::BIGINT AS nearby_count
FROM grid a
JOIN grid b ON b.lat_cell BETWEEN a.lat_cell - 1 AND a.lat_cell + 1 AND abs(a.lon_cell - b.lon_cell) <= 1
GROUP BY ALL
