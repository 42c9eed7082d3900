WITH processed AS (
    SELECT feed, feed_date, count(*) AS table_rows FROM gated_rows GROUP BY ALL
), landed AS (
    SELECT feed, feed_date, count(*) FILTER (NOT is_header AND record_text <> '') AS records
    FROM named_records
    WHERE feed IS NOT NULL
    GROUP BY ALL
), span AS (
    SELECT min(feed_date) + unnest(range(max(feed_date) - min(feed_date) + 1))::INTEGER AS feed_date
    FROM (SELECT feed_date FROM processed UNION ALL SELECT feed_date FROM landed)
), expected AS (
    SELECT unnest(['bookings', 'payments', 'reviews']) AS feed, feed_date FROM span
)
SELECT feed, feed_date,
    CASE WHEN table_rows > 0 THEN 'processed' WHEN records > 0 THEN 'waiting' WHEN records = 0 THEN 'empty'
        ELSE 'missing' END AS status,
    coalesce(table_rows, records, 0) AS row_count
FROM expected LEFT JOIN processed USING (feed, feed_date) LEFT JOIN landed USING (feed, feed_date)
