WITH rules (feed, rule_name, rule_no) AS (
    VALUES ('bookings', 'missing_value', 1), ('bookings', 'invalid_price', 2), ('bookings', 'invalid_dates', 3),
        ('payments', 'missing_value', 1), ('payments', 'invalid_amount', 2),
        ('reviews', 'missing_value', 1), ('reviews', 'invalid_rating', 2)
), checked AS (
    SELECT 'bookings' AS feed, feed_date,
        [booking_id IS NULL OR listing_id IS NULL OR guest_id IS NULL OR booking_date IS NULL
            OR check_in_time IS NULL OR check_out_time IS NULL OR price IS NULL,
            price <= 0, check_in_time > check_out_time] AS broken
    FROM bookings
    UNION ALL
    SELECT 'payments', feed_date,
        [payment_id IS NULL OR booking_id IS NULL OR amount IS NULL OR payment_method IS NULL, amount <= 0]
    FROM payments
    UNION ALL
    SELECT 'reviews', feed_date, [review_id IS NULL OR listing_id IS NULL, rating NOT BETWEEN 1 AND 5]
    FROM reviews
)
SELECT feed, rule_name, count(feed_date) AS rows_checked,
    count(*) FILTER (broken[rule_no]) AS violations,
    count(*) FILTER (broken[rule_no] AND len([flag FOR flag IN broken IF flag]) = 1) AS sole_violations,
    count(DISTINCT feed_date) FILTER (broken[rule_no]) AS days_affected
FROM rules LEFT JOIN checked USING (feed)
GROUP BY feed, rule_name
