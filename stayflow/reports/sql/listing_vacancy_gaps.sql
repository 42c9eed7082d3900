SELECT listing_id, lag(night_date) OVER (PARTITION BY listing_id ORDER BY night_date) + 1 AS gap_start,
    night_date - 1 AS gap_end, (night_date - gap_start)::INTEGER AS vacant_nights
FROM (SELECT DISTINCT listing_id, night_date FROM stay_nights)
QUALIFY vacant_nights > 0
