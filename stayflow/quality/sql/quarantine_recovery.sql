WITH rejected AS (
    SELECT feed, record_id, count(*) AS invalid_rows, min(feed_date) AS first_invalid_date
    FROM gated_rows
    WHERE NOT is_valid AND record_id IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, min(g.feed_date) AS recovered_date,
    (min(g.feed_date) - r.first_invalid_date)::INTEGER AS days_to_recover
FROM rejected r
LEFT JOIN gated_rows g
    ON g.feed = r.feed AND g.record_id = r.record_id AND g.is_valid AND g.feed_date >= r.first_invalid_date
GROUP BY r.feed, r.record_id, r.invalid_rows, r.first_invalid_date
