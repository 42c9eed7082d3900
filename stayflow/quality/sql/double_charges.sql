SELECT booking_id, amount, count(*) AS charge_count, max(p.feed_date) AS last_feed_date,
    round(any_value(paid) - any_value(price)::DECIMAL(38, 8), 2)::DOUBLE AS overpaid_amount
FROM (SELECT *, sum(amount::DECIMAL(38, 8)) OVER (PARTITION BY booking_id) AS paid FROM current_payments) p
JOIN current_bookings USING (booking_id)
GROUP BY booking_id, amount
HAVING charge_count > 1 AND overpaid_amount >= amount
