WITH numbers AS (
    SELECT 'bookings' AS feed, 'no_of_guests' AS column_name, feed_date, no_of_guests::DOUBLE AS number FROM bookings
    UNION ALL SELECT 'bookings', 'price', feed_date, price FROM bookings
    UNION ALL SELECT 'payments', 'amount', feed_date, amount FROM payments
    UNION ALL SELECT 'reviews', 'rating', feed_date, rating FROM reviews
), banded AS (
    SELECT feed, column_name, date_trunc('month', feed_date)::DATE AS feed_month,
        CASE WHEN number IS NULL THEN 'missing' WHEN NOT isfinite(number) THEN 'not finite'
            WHEN number <= 0 THEN 'not positive' ELSE round(5 * log10(number))::BIGINT::VARCHAR END AS band,
        count(*) AS copies
    FROM numbers GROUP BY ALL
), shares AS (
    SELECT *, (sum(copies) OVER (PARTITION BY feed, column_name, feed_month))::BIGINT AS row_count FROM banded
), months AS (
    SELECT *, lag(feed_month) OVER (PARTITION BY feed, column_name ORDER BY feed_month) AS previous_month
    FROM (SELECT DISTINCT feed, column_name, feed_month, row_count FROM shares)
)
SELECT *, CASE WHEN previous_month IS NOT NULL THEN 1 - (
    SELECT coalesce(sum(least(a.copies / a.row_count, b.copies / b.row_count)), 0)
    FROM shares AS a JOIN shares AS b USING (feed, column_name, band)
    WHERE a.feed = months.feed AND a.column_name = months.column_name
        AND a.feed_month = months.feed_month AND b.feed_month = months.previous_month
) END AS drift
FROM months
