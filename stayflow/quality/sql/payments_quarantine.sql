SELECT * EXCLUDE (is_valid), concat_ws(',',
    CASE WHEN payment_id IS NULL OR booking_id IS NULL OR amount IS NULL OR payment_method IS NULL
        THEN 'missing_value' END,
    CASE WHEN amount <= 0 THEN 'invalid_amount' END) AS failure_reasons
FROM gated_payments
WHERE NOT is_valid
