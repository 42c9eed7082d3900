SELECT payment_id AS paymentId, booking_id AS bookingId, amount, lower(payment_method) AS paymentMethod
FROM loaded_payments
