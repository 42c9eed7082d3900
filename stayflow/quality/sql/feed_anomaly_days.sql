WITH daily AS (
    SELECT feed, feed_date, count(*) AS rows_read, count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM gated_rows
    GROUP BY ALL
), compared AS (
    SELECT d.*, count(p.feed_date) AS past_days, sum(p.rows_read) AS past_rows, sum(p.invalid_rows) AS past_invalid
    FROM daily d LEFT JOIN daily p ON p.feed = d.feed AND d.feed_date - p.feed_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT feed, feed_date, rows_read, invalid_rows,
    CASE WHEN past_days >= 7 THEN past_rows / past_days END AS usual_rows,
    CASE WHEN past_days >= 7 THEN past_invalid / past_rows END AS usual_invalid_share,
    past_days >= 7 AND (rows_read * past_days > 2 * past_rows OR 2 * rows_read * past_days < past_rows)
        AS volume_alert,
    past_days >= 7 AND invalid_rows >= 5 AND invalid_rows * past_rows > 3 * past_invalid * rows_read
        AS quality_alert
FROM compared
