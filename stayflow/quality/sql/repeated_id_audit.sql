SELECT feed, record_id, count(*) AS loaded_rows, count(DISTINCT content) AS version_count,
    count(DISTINCT feed_date) AS delivery_days, min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM (SELECT DISTINCT * FROM gated_rows WHERE is_valid)
GROUP BY feed, record_id
HAVING count(*) > 1
