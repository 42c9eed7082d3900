WITH totals AS (
    SELECT date_trunc('month', feed_date)::DATE AS feed_month, lower(payment_method) AS payment_method,
        count(*) AS payment_count, sum(amount) AS total_amount
    FROM current_payments
    GROUP BY 1, 2
)
SELECT *, total_amount / sum(total_amount) OVER (PARTITION BY feed_month) AS amount_share FROM totals
