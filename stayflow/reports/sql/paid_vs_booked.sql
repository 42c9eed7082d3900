SELECT booking_id, price, count(amount) AS payment_count, coalesce(sum(amount), 0) AS paid_amount,
    round(price::DECIMAL(38, 8) - paid_amount::DECIMAL(38, 8), 2)::DOUBLE AS balance,
    CASE WHEN payment_count = 0 THEN 'unpaid' WHEN balance = 0 THEN 'settled' WHEN balance > 0 THEN 'underpaid'
        ELSE 'overpaid' END AS status
FROM current_bookings LEFT JOIN current_payments USING (booking_id)
GROUP BY booking_id, price
