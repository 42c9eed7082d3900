SELECT * FROM payments
EXCEPT
SELECT * EXCLUDE (is_valid) FROM gated_payments WHERE NOT is_valid
