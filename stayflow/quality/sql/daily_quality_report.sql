SELECT feed, feed_date, count(*) AS rows_read,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(DISTINCT (record_id, content)) FILTER (is_valid) AS valid_rows,
    rows_read - invalid_rows - valid_rows AS repeated_rows,
    invalid_rows / rows_read AS invalid_share
FROM gated_rows
GROUP BY feed, feed_date
